"""The autoencoder's gradients, Adam steps, training and thresholds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from anomalog.operators.autoencoder import (
    AdamState,
    adam_epoch,
    forward,
    init_layers,
    loss_and_gradients,
    pack,
    reconstruction_errors,
    unpack,
)
from anomalog.operators.scoring import score_vectors
from anomalog.sources.models import SavedModel, load_saved_model, save_model


def fixed_layers(widths=(64, 32, 8, 32, 64)):
    layers = []
    for l, (i_dim, o_dim) in enumerate(zip(widths[:-1], widths[1:])):
        i = np.arange(o_dim)[:, None]
        j = np.arange(i_dim)[None, :]
        w = ((7 * i + 13 * j + 5 * l) % 17 - 8) / 32
        b = ((np.arange(o_dim) + l) % 5 - 2) / 64
        layers.append((w.astype(float), b.astype(float)))
    return layers


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    layers = init_layers(6, 4, 2, seed=1)
    x = rng.normal(size=(5, 6))
    _, grads = loss_and_gradients(layers, x)
    flat, shapes = pack(layers), [(4, 6), (2, 4), (4, 2), (6, 4)]
    g = pack(grads)
    eps = 1e-6
    for k in rng.choice(len(flat), 25, replace=False):
        up, down = flat.copy(), flat.copy()
        up[k] += eps
        down[k] -= eps
        numeric = (loss_and_gradients(unpack(up, shapes), x)[0] - loss_and_gradients(unpack(down, shapes), x)[0]) / (2 * eps)
        assert abs(numeric - g[k]) < 1e-6 * max(1.0, abs(numeric))


def test_adam_step_by_hand():
    layers = init_layers(3, 2, 1, seed=2)
    x = np.ones((2, 3))
    state = AdamState([(2, 3), (1, 2), (2, 1), (3, 2)], pack(layers))
    _, grads = loss_and_gradients(layers, x)
    g = pack(grads)
    before = state.params.copy()
    adam_epoch(state, [x], lr=0.01)
    m = 0.1 * g
    v = 0.001 * g * g
    expect = before - 0.01 * (m / 0.1) / (np.sqrt(v / 0.001) + 1e-8)
    assert np.allclose(state.params, expect)


def test_scoring_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(40, 64)).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "k long, vec array<float>")
    model = SavedModel(1, fixed_layers(), 0.01, "active", "message", 64, 32, 8)
    got = {r.k: r.recon_error for r in score_vectors(df.repartition(3), "vec", {1: model}, ["k"]).collect()}
    want = reconstruction_errors(model.layers, vecs.astype(np.float64))
    assert np.allclose([got[i] for i in range(40)], want, rtol=1e-12)


def test_model_save_and_load(spark, tmp_path):
    layers = fixed_layers()
    save_model(spark, str(tmp_path / "m"), 9, layers, 0.0123456789, "message", "cached", 3, 32, 1e-4, 0.9)
    model = load_saved_model(spark, str(tmp_path / "m"))
    assert model.threshold == 0.0123456789
    assert all(np.array_equal(a[0], b[0]) and np.array_equal(a[1], b[1]) for a, b in zip(model.layers, layers))
    x = np.random.default_rng(1).normal(size=(3, 64))
    assert np.array_equal(forward(model.layers, x), forward(layers, x))


def test_weight_rows_without_arrow_conversion(spark):
    from anomalog.operators.autoencoder import init_layers
    from anomalog.sources.models import weights_frame

    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "false")
    try:
        rows = weights_frame(spark, 3, init_layers(4, 3, 2, 1)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
    assert len(rows) == 2 * (4 * 3 + 3 * 2) + 3 + 2 + 3 + 4 and {r.in_idx is None for r in rows if r.param == "bias"} == {True}
