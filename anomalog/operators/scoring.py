"""Scoring: vectors through saved autoencoders, and scores back onto rows.

Vectors are scored in Arrow batches with NumPy matrix products against
weights shipped once per executor as a broadcast. Many log rows share one
normalised message, so the expensive step runs once per distinct text and the
per-row work is a join against that (much smaller) scored-text table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from anomalog.operators.autoencoder import forward, reconstruction_errors
from anomalog.sources.models import SavedModel

# Largest table (in bytes, measured) joined by shipping it to every task.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def usable_vector(vec: Column, dim: int) -> Column:
    """A vector that can be scored: present, ``dim`` values, none null or NaN."""
    return (
        vec.isNotNull()
        & (F.size(vec) == dim)
        & F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x))
    )


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return np.asarray(values, dtype=np.float64).reshape(-1, dim)


def _broadcast(df: DataFrame, value):
    return df.sparkSession.sparkContext.broadcast(value)


def score_vectors(df: DataFrame, vec_col: str, models: dict[int, SavedModel],
                  keep: list[str]) -> DataFrame:
    """One row per (input row, model): ``keep`` columns, ``model_id``, ``recon_error``.

    Input rows must hold usable vectors of the models' input width (filter
    with ``usable_vector`` first). Errors are computed in double precision.
    """
    if not models:
        raise ValueError("no model to score with")
    dims = {m.input_dim for m in models.values()}
    if len(dims) != 1:
        raise ValueError(f"models disagree on input width: {sorted(dims)}")
    dim = dims.pop()
    packed = [(mid, m.layers) for mid, m in sorted(models.items())]
    weights = _broadcast(df, packed)
    keep_fields = [df.schema[c] for c in keep]
    out_schema = StructType(keep_fields + [StructField("model_id", LongType()), StructField("recon_error", DoubleType())])

    def score(batches):
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            x = _matrix(batch.column(vec_col), dim)
            kept = [batch.column(c) for c in keep]
            for model_id, layers in weights.value:
                errors = reconstruction_errors(layers, x)
                arrays = kept + [pa.array(np.full(n, model_id, dtype=np.int64)), pa.array(errors)]
                yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(
                    [pa.field(f.name, batch.schema.field(f.name).type) for f in keep_fields]
                    + [pa.field("model_id", pa.int64()), pa.field("recon_error", pa.float64())]))

    return df.select(*keep, vec_col).mapInArrow(score, out_schema)


def reconstruct_vectors(df: DataFrame, vec_col: str, model: SavedModel, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``recon``: the model's output for each usable vector."""
    weights = _broadcast(df, model.layers)
    dim = model.input_dim
    keep_fields = [df.schema[c] for c in keep]
    out_schema = StructType(keep_fields + [StructField("recon", ArrayType(DoubleType()))])

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            out = forward(weights.value, _matrix(batch.column(vec_col), dim))
            recon = pa.FixedSizeListArray.from_arrays(pa.array(out.ravel()), dim).cast(pa.list_(pa.float64()))
            arrays = [batch.column(c) for c in keep] + [recon]
            names = keep + ["recon"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return df.select(*keep, vec_col).mapInArrow(run, out_schema)


def text_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    """One usable vector per text: ``text, text_id, vec``.

    Several cached rows can carry the same text (vectors made from raw
    messages that mask to one text); the one with the smallest ``text_id``
    stands for the text, so every row maps to one score.
    """
    usable = vectors.where(usable_vector(F.col("vec"), dim) & F.col("text").isNotNull())
    best = usable.groupBy("text").agg(F.min_by(F.struct("text_id", "vec"), F.col("text_id")).alias("b"))
    return best.select("text", F.col("b.text_id").alias("text_id"), F.col("b.vec").alias("vec"))


def scored_texts(vectors: DataFrame, models: dict[int, SavedModel], dim: int | None = None) -> DataFrame:
    """``text_id, text, model_id, recon_error`` for every text with a usable vector."""
    if dim is None:
        dim = next(iter(models.values())).input_dim
    return score_vectors(text_vectors(vectors, dim), "vec", models, keep=["text_id", "text"])


def fits_broadcast(vectors: DataFrame, n_models: int = 1, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether texts scored from ``vectors`` are small enough to ship to every task.

    Measured with one aggregation over the cached-vector table's text column
    (text bytes plus fixed-width fields per model), which bounds the size of
    the scored table derived from it.
    """
    total = vectors.select(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(48)).alias("b")
    ).collect()[0].b or 0
    return total * max(1, n_models) <= max_bytes


def with_text_scores(rows: DataFrame, text_col: str, lookup: DataFrame, how: str = "left",
                     broadcast: bool = False) -> DataFrame:
    """Attach ``text_id`` and ``recon_error`` of one model by exact text match.

    With ``broadcast`` (set only after ``fits_broadcast``) the scored texts go
    to every task and the rows are not shuffled; otherwise the join shuffles
    on the text and adaptive execution splits hot texts.
    """
    right = lookup.select(F.col("text").alias("__text"), "text_id", "recon_error")
    if broadcast:
        right = F.broadcast(right)
    joined = rows.join(right, rows[text_col] == right["__text"], how)
    return joined.drop("__text")


def flag(recon_error: Column, threshold: float | Column) -> Column:
    """Strictly above the threshold; null and NaN errors never pass."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.coalesce((recon_error > t) & ~F.isnan(recon_error), F.lit(False))
