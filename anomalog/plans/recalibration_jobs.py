"""Moving the saved models from cached vectors to the text encoder.

A model embeds either the masked message or the text composed from all fields
(its ``text_mode``). Every distinct text is embedded and scored once; a text's
number of training rows then weighs its score in the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalog.functions.keys import TRAIN_PERCENT, split_bucket
from anomalog.functions.text import normalize_message
from anomalog.operators.features import complete_rows, prepare_logs, with_model_text
from anomalog.operators.scoring import flag, score_vectors
from anomalog.operators.text_encoder import ENCODER_NAME, embed, tokenize
from anomalog.operators.threshold import grouped_percentiles
from anomalog.plans.common import ScoringContext
from anomalog.plans.upload_jobs import UploadBatch, upload_lines
from anomalog.sources.csv_io import write_csv
from anomalog.sources.logs import LOG_COLUMNS, distinct_log_records
from anomalog.sources.scratch import VectorCache, new_folder, stored
from anomalog.sources.tables import MODEL_REGISTRY_TABLE, MODEL_WEIGHTS_TABLE

# The column of the prepared rows that each text mode embeds.
MODE_COLUMNS = {"message": "message", "composed": "text"}


def _model_rows(ctx: ScoringContext) -> DataFrame:
    """Per distinct usable log row: log_id, in_training, message (masked) and text (composed)."""
    logs = distinct_log_records(ctx.logs.select("log_id", "log_level", "service", "message", "time_taken"))
    rows = with_model_text(complete_rows(prepare_logs(logs)))
    return rows.select("log_id", (split_bucket(F.col("log_id")) < TRAIN_PERCENT).alias("in_training"), "message", "text")


def tokenize_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """The word pieces of every distinct composed text."""
    ctx = ScoringContext(spark, root)
    return tokenize(_model_rows(ctx).select("text").distinct(), ctx.encoder)


def embed_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """The vector of every distinct text that a model can embed, composed or message."""
    ctx = ScoringContext(spark, root)
    texts = _model_rows(ctx).select(F.explode(F.array("message", "text")).alias("text")).distinct()
    return embed(texts, ctx.encoder)


@dataclass
class Recalibration:
    """Models scored with the text encoder on the historical logs."""

    rows: DataFrame            # log_id, in_training, message, text
    scores: DataFrame          # text, training_rows, model_id, recon_error
    thresholds: dict[int, float]


def recalibrate(ctx: ScoringContext, models: dict[int, SavedModel]) -> Recalibration:
    """Each model's threshold at its own percentile of the training rows' errors.

    Raises if a model has an unknown text mode or there is no training row.
    """
    unknown = {i: m.text_mode for i, m in models.items() if m.text_mode not in MODE_COLUMNS}
    if unknown:
        raise ValueError(f"models with an unknown text mode: {unknown}")
    rows = stored(_model_rows(ctx), "model-rows")
    parts = []
    for mode in sorted({m.text_mode for m in models.values()}):
        own = {i: m for i, m in models.items() if m.text_mode == mode}
        texts = rows.groupBy(F.col(MODE_COLUMNS[mode]).alias("text")).agg(F.count_if("in_training").alias("training_rows"))
        parts.append(score_vectors(embed(texts, ctx.encoder), "vec", own, ["text", "training_rows"]))
    scores = parts[0]
    for part in parts[1:]:
        scores = scores.unionAll(part)
    scores = stored(scores, "model-scores")
    wanted = ctx.registry.where(F.col("model_id").isin(list(models))).select("model_id", "percentile").collect()
    thresholds = grouped_percentiles(scores, "model_id", "recon_error", {r.model_id: r.percentile for r in wanted}, "training_rows")
    if len(thresholds) < len(models):
        raise ValueError("no training rows to calibrate a threshold on")
    return Recalibration(rows, scores, thresholds)


def _limits(spark: SparkSession, thresholds: dict[int, float]) -> DataFrame:
    rows = [(i, float(t), repr(float(t))) for i, t in thresholds.items()]
    return F.broadcast(spark.createDataFrame(rows, "model_id long, threshold double, new_text string"))


def recalibrate_saved_models(ctx: ScoringContext, output: str) -> DataFrame:
    """Reset every saved model's threshold, save the models under ``output``, and flag held-out rows.

    Returns model_id, log_id, text (as the model reads it), recon_error and
    threshold of each held-out row strictly above its model's threshold. The
    tables under ``output`` are those of a model store, with the threshold as
    decimal text and this encoder's name.
    """
    done = recalibrate(ctx, ctx.models)
    limits = _limits(ctx.spark, done.thresholds)
    registry = ctx.registry.join(limits, "model_id")
    registry = registry.withColumns({"threshold_text": F.col("new_text"), "encoder": F.lit(ENCODER_NAME)}).select(ctx.registry.columns)
    registry.write.parquet(f"{output.rstrip('/')}/{MODEL_REGISTRY_TABLE}")
    ctx.weights.write.parquet(f"{output.rstrip('/')}/{MODEL_WEIGHTS_TABLE}")
    above = done.scores.join(limits, "model_id").where(flag(F.col("recon_error"), F.col("threshold")))
    held_out = done.rows.where(~F.col("in_training"))
    parts = []
    for mode, column in MODE_COLUMNS.items():
        own = [i for i, m in ctx.models.items() if m.text_mode == mode]
        rows = held_out.select("log_id", F.col(column).alias("text"))
        parts.append(rows.join(above.where(F.col("model_id").isin(own)), "text"))
    return parts[0].unionAll(parts[1]).select("model_id", "log_id", "text", "recon_error", "threshold")


def recalibrate_saved_models_job(spark: SparkSession, root: str) -> DataFrame:
    """Held-out log rows above each saved model's new threshold under the text encoder."""
    return recalibrate_saved_models(ScoringContext(spark, root), new_folder(spark, "recalibrated-models"))


def score_unseen_messages(ctx: ScoringContext, lines: DataFrame, cache: VectorCache, output: str) -> DataFrame:
    """Score the upload rows whose masked message has no cached vector, and append the anomalies to ``output``.

    ``cache`` keeps the new vectors, so a message is embedded by the first run
    that meets it. The threshold is the active model's, recalibrated for the
    text encoder. The active model must read messages.
    """
    if ctx.active.text_mode != "message":
        raise ValueError(f"the active model reads {ctx.active.text_mode!r} texts, not messages")
    threshold = recalibrate(ctx, {ctx.active_id: ctx.active}).thresholds[ctx.active_id]
    valid = UploadBatch(lines).valid.where(F.col("message").isNotNull())
    rows = valid.withColumn("_text", normalize_message(F.col("message")))
    seen = ctx.small(ctx.active_lookup.select(F.col("text").alias("_text")))
    unseen = stored(rows.join(seen, "_text", "left_anti"), "unseen-uploads")
    texts = unseen.select(F.col("_text").alias("text")).distinct()
    cache.add_missing(texts, lambda missing: embed(missing, ctx.encoder))
    vectors = cache.vectors().join(texts, "text", "left_semi")
    scores = score_vectors(vectors, "vec", {ctx.active_id: ctx.active}, ["text"]).select(F.col("text").alias("_text"), "recon_error")
    scored = unseen.join(scores, "_text").select(
        "file_name", "line_no", *LOG_COLUMNS, "recon_error",
        F.lit(threshold).alias("threshold"), flag(F.col("recon_error"), threshold).alias("is_anomaly"),
    )
    write_csv(scored.where("is_anomaly").select(*LOG_COLUMNS, "recon_error"), output)
    return scored


def score_unseen_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Every upload row without a cached vector, with its score and whether it is an anomaly."""
    cache = VectorCache(spark, new_folder(spark, "message-vectors"))
    return score_unseen_messages(ScoringContext(spark, root), upload_lines(spark, root), cache, new_folder(spark, "unseen-anomalies"))
