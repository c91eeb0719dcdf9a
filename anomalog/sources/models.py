"""Saved autoencoders: the model registry and the per-layer weight table.

A model is one registry row (widths, training settings, text mode and the
threshold as decimal text) plus one weight-table row per parameter. Saving a
model writes both as Parquet under a folder, in the same shape, so saved and
registered models load the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from anomalog.operators.autoencoder import Layers, layer_widths
from anomalog.sources.tables import MODEL_REGISTRY_TABLE, MODEL_WEIGHTS_TABLE, read_table

# A threshold is kept as decimal text; anything else reads as missing.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
ACTIVE_STATUS = "active"

REGISTRY_SCHEMA = StructType(
    [
        StructField("model_id", LongType(), False),
        StructField("created_at", TimestampType(), False),
        StructField("status", StringType(), False),
        StructField("text_mode", StringType(), False),
        StructField("encoder", StringType(), False),
        StructField("input_dim", IntegerType(), False),
        StructField("hidden_dim", IntegerType(), False),
        StructField("bottleneck_dim", IntegerType(), False),
        StructField("epochs", IntegerType(), False),
        StructField("batch_size", IntegerType(), False),
        StructField("learning_rate", DoubleType(), False),
        StructField("percentile", DoubleType(), False),
        StructField("threshold_text", StringType(), False),
    ]
)

WEIGHTS_SCHEMA = StructType(
    [
        StructField("model_id", LongType(), False),
        StructField("layer", IntegerType(), False),
        StructField("param", StringType(), False),
        StructField("out_idx", IntegerType(), False),
        StructField("in_idx", IntegerType(), True),
        StructField("value", DoubleType(), False),
    ]
)


@dataclass
class SavedModel:
    """A model ready for scoring: its layers, threshold and settings."""

    model_id: int
    layers: Layers
    threshold: float | None
    status: str
    text_mode: str
    input_dim: int
    hidden_dim: int
    bottleneck_dim: int


def threshold_value(text_col) -> F.Column:
    """The threshold text read as a double; null when it is not a decimal number."""
    return F.when(text_col.rlike(DECIMAL_TEXT_PATTERN), text_col.try_cast("double"))


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MODEL_REGISTRY_TABLE)


def read_weights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MODEL_WEIGHTS_TABLE)


def model_thresholds(registry: DataFrame) -> DataFrame:
    """Each model's threshold and whether it is the active one."""
    return registry.select(
        "model_id",
        "status",
        "text_mode",
        threshold_value(F.col("threshold_text")).alias("threshold"),
        (F.col("status") == F.lit(ACTIVE_STATUS)).alias("is_active"),
    )


def layer_report(registry: DataFrame, weights: DataFrame) -> DataFrame:
    """Per (model, layer): sizes found, completeness and agreement with the widths.

    A layer is complete when every (out, in) cell below its extent has exactly
    one weight and every output exactly one bias.
    """
    is_w = F.col("param") == "weight"
    is_b = F.col("param") == "bias"
    per_layer = weights.groupBy("model_id", "layer").agg(
        (F.max(F.when(is_w, F.col("out_idx"))) + 1).cast("int").alias("n_out"),
        (F.max(F.when(is_w, F.col("in_idx"))) + 1).cast("int").alias("n_in"),
        F.count(F.when(is_w, 1)).alias("n_weights"),
        F.count(F.when(is_b, 1)).alias("n_biases"),
        F.count_distinct(F.when(is_w, F.struct("out_idx", "in_idx"))).alias("distinct_weights"),
        F.count_distinct(F.when(is_b, F.col("out_idx"))).alias("distinct_biases"),
        F.min(F.when(is_w, F.least("out_idx", "in_idx"))).alias("min_w_idx"),
        F.min(F.when(is_b, F.col("out_idx"))).alias("min_b_idx"),
        F.max(F.when(is_b, F.col("out_idx"))).alias("max_b_idx"),
        F.count(F.when(is_w & F.col("in_idx").isNull(), 1)).alias("weights_without_input"),
    )
    n_out, n_in = F.col("n_out"), F.col("n_in")
    complete = (
        n_out.isNotNull()
        & n_in.isNotNull()
        & (F.col("n_weights") == n_out * n_in)
        & (F.col("distinct_weights") == F.col("n_weights"))
        & (F.col("min_w_idx") >= 0)
        & (F.col("weights_without_input") == 0)
        & (F.col("n_biases") == n_out)
        & (F.col("distinct_biases") == n_out)
        & (F.col("min_b_idx") >= 0)
        & (F.col("max_b_idx") < n_out)
    )
    widths = registry.select("model_id", "input_dim", "hidden_dim", "bottleneck_dim")
    def dims(o: str, i: str) -> F.Column:
        return F.struct(F.col(o).alias("o"), F.col(i).alias("i"))

    expected = (
        F.when(F.col("layer") == 0, dims("hidden_dim", "input_dim"))
        .when(F.col("layer") == 1, dims("bottleneck_dim", "hidden_dim"))
        .when(F.col("layer") == 2, dims("hidden_dim", "bottleneck_dim"))
        .when(F.col("layer") == 3, dims("input_dim", "hidden_dim"))
    )
    found = F.struct(n_out.alias("o"), n_in.alias("i"))
    return (
        per_layer.join(widths, "model_id", "left")
        .select(
            "model_id",
            "layer",
            "n_out",
            "n_in",
            "n_weights",
            "n_biases",
            F.coalesce(complete, F.lit(False)).alias("complete"),
            F.coalesce(expected.isNotNull() & (found == expected), F.lit(False)).alias("matches"),
        )
    )


def load_models(registry: DataFrame, weights: DataFrame, model_ids: list[int] | None = None) -> dict[int, SavedModel]:
    """Restore models as NumPy layers (all registered ones by default).

    Give ``model_ids`` to bring only those models' weights to the driver.
    """
    reg = registry
    if model_ids is not None:
        reg = reg.where(F.col("model_id").isin([int(m) for m in model_ids]))
    reg_rows = reg.select(
        "model_id", "status", "text_mode", "input_dim", "hidden_dim", "bottleneck_dim",
        threshold_value(F.col("threshold_text")).alias("threshold"),
    ).collect()
    if not reg_rows:
        return {}
    ids = [int(r.model_id) for r in reg_rows]
    table = (
        weights.where(F.col("model_id").isin(ids))
        .select("model_id", "layer", "param", "out_idx", "in_idx", "value")
        .toPandas()
    )
    models = {}
    for r in reg_rows:
        shapes = layer_widths(r.input_dim, r.hidden_dim, r.bottleneck_dim)
        rows = table[table.model_id == r.model_id]
        layers = []
        for layer, (out_dim, in_dim) in enumerate(shapes):
            lw = rows[(rows.layer == layer) & (rows.param == "weight")]
            lb = rows[(rows.layer == layer) & (rows.param == "bias")]
            if len(lw) != out_dim * in_dim or len(lb) != out_dim:
                raise ValueError(f"model {r.model_id} layer {layer} is incomplete")
            w = np.full((out_dim, in_dim), np.nan)
            w[lw.out_idx.to_numpy(int), lw.in_idx.to_numpy(int)] = lw.value.to_numpy(float)
            b = np.full(out_dim, np.nan)
            b[lb.out_idx.to_numpy(int)] = lb.value.to_numpy(float)
            if np.isnan(w).any() or np.isnan(b).any():
                raise ValueError(f"model {r.model_id} layer {layer} has missing cells")
            layers.append((w, b))
        models[int(r.model_id)] = SavedModel(
            model_id=int(r.model_id), layers=layers, threshold=r.threshold, status=r.status,
            text_mode=r.text_mode, input_dim=r.input_dim, hidden_dim=r.hidden_dim,
            bottleneck_dim=r.bottleneck_dim,
        )
    return models


def active_model_id(registry: DataFrame) -> int:
    """The single model whose status is ``active``."""
    rows = registry.where(F.col("status") == ACTIVE_STATUS).select("model_id").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one active model, found {len(rows)}")
    return int(rows[0].model_id)


def model_id_with_status(registry: DataFrame, status: str) -> int:
    rows = registry.where(F.col("status") == status).select("model_id").orderBy(F.col("created_at").desc()).limit(1).collect()
    if not rows:
        raise ValueError(f"no model with status {status!r}")
    return int(rows[0].model_id)


def weights_frame(spark: SparkSession, model_id: int, layers: Layers) -> DataFrame:
    """The weight-table rows of one model."""
    rows = []
    for layer, (w, b) in enumerate(layers):
        rows += [(int(model_id), layer, "weight", out, i, float(v)) for out, row in enumerate(w) for i, v in enumerate(row)]
        rows += [(int(model_id), layer, "bias", out, None, float(v)) for out, v in enumerate(b)]
    return spark.createDataFrame(rows, schema=WEIGHTS_SCHEMA)


def save_model(spark: SparkSession, path: str, model_id: int, layers: Layers, threshold: float,
               text_mode: str, encoder: str, epochs: int, batch_size: int, learning_rate: float,
               percentile: float, status: str = "candidate", mode: str = "errorifexists") -> None:
    """Write a model as ``<path>/model_registry`` and ``<path>/model_weights``.

    The threshold is stored as decimal text (Python's shortest form).
    """
    import datetime

    input_dim = layers[0][0].shape[1]
    hidden_dim = layers[0][0].shape[0]
    bottleneck_dim = layers[1][0].shape[0]
    registry = spark.createDataFrame(
        [(int(model_id), datetime.datetime.now(datetime.timezone.utc), status, text_mode, encoder,
          int(input_dim), int(hidden_dim), int(bottleneck_dim), int(epochs), int(batch_size),
          float(learning_rate), float(percentile), repr(float(threshold)))],
        schema=REGISTRY_SCHEMA,
    )
    registry.write.mode(mode).parquet(f"{path.rstrip('/')}/{MODEL_REGISTRY_TABLE}")
    weights_frame(spark, model_id, layers).write.mode(mode).parquet(f"{path.rstrip('/')}/{MODEL_WEIGHTS_TABLE}")


def load_saved_model(spark: SparkSession, path: str) -> SavedModel:
    """Read back a model written by ``save_model``."""
    registry = spark.read.parquet(f"{path.rstrip('/')}/{MODEL_REGISTRY_TABLE}")
    weights = spark.read.parquet(f"{path.rstrip('/')}/{MODEL_WEIGHTS_TABLE}")
    models = load_models(registry, weights)
    if len(models) != 1:
        raise ValueError(f"expected one model under {path}, found {len(models)}")
    return next(iter(models.values()))
