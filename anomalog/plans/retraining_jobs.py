"""Retraining the active model on uploads that have been processed since it was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalog.functions.keys import stable_row_id
from anomalog.functions.text import normalize_message
from anomalog.operators.scoring import score_vectors, text_vectors
from anomalog.operators.threshold import grouped_percentiles
from anomalog.operators.training import fit_autoencoder
from anomalog.plans.common import ScoringContext
from anomalog.plans.upload_jobs import UploadBatch, upload_lines
from anomalog.sources.models import SavedModel, save_model
from anomalog.sources.scratch import new_folder, stored
from anomalog.sources.tables import PROCESSED_FILES_TABLE, read_table

VERSIONS = ("active", "retrained")


def retrain_active_model(ctx: ScoringContext, lines: DataFrame, processed: DataFrame, output: str) -> DataFrame:
    """Continue training the active model, save the result under ``output`` and compare both on later uploads.

    Rows of files in ``processed`` are trained on, with the settings that the
    active model was made with; all others test. Returns one row per version:
    version, train_rows, test_rows, train_error and test_error (mean errors;
    null without rows) and threshold (at the active model's percentile of the
    training errors). The new model is saved with status ``candidate`` beside
    its mean loss per epoch; the active one stays as it is. Raises if there is
    no training row.
    """
    active = ctx.active
    settings = ctx.registry.where(F.col("model_id") == ctx.active_id).first()
    vectors = ctx.small(text_vectors(ctx.vectors, active.input_dim))
    valid = UploadBatch(lines).valid.where(F.col("message").isNotNull())
    files = processed.select("file_name", F.lit(True).alias("in_training")).distinct()
    rows = stored(
        valid.select("file_name", stable_row_id(F.col("file_name"), F.col("line_no")).alias("row_id"), normalize_message(F.col("message")).alias("text"))
        .join(vectors, "text")
        .join(files, "file_name", "left")
        .select("row_id", "text_id", "vec", F.coalesce("in_training", F.lit(False)).alias("in_training")),
        "retraining-rows",
    )
    fit = fit_autoencoder(
        rows.where("in_training"), "row_id", "vec", active.input_dim, active.hidden_dim, active.bottleneck_dim,
        epochs=settings.epochs, batch_size=settings.batch_size, lr=settings.learning_rate, start=active.layers,
    )
    new_id = int(ctx.registry.agg(F.max("model_id")).first()[0]) + 1
    retrained = SavedModel(new_id, fit.layers, None, "candidate", active.text_mode, active.input_dim, active.hidden_dim, active.bottleneck_dim)
    texts = rows.groupBy("text_id").agg(
        F.any_value("vec").alias("vec"), F.count_if("in_training").alias("train"), F.count_if(~F.col("in_training")).alias("test")
    )
    scores = stored(score_vectors(texts, "vec", {ctx.active_id: active, new_id: retrained}, ["train", "test"]), "retraining-scores")
    thresholds = grouped_percentiles(scores, "model_id", "recon_error", dict.fromkeys((ctx.active_id, new_id), settings.percentile), "train")

    path = output.rstrip("/")
    save_model(
        ctx.spark, path, new_id, fit.layers, thresholds[new_id], active.text_mode, settings.encoder,
        settings.epochs, settings.batch_size, settings.learning_rate, settings.percentile,
    )
    history = [(h.epoch, h.loss, h.rows, h.batches) for h in fit.history]
    ctx.spark.createDataFrame(history, "epoch int, loss double, rows long, batches long").write.parquet(f"{path}/loss_history")

    mean = lambda rows: F.try_divide(F.sum(F.col("recon_error") * F.col(rows)), F.sum(rows))
    names = ctx.spark.createDataFrame(
        [(i, name, thresholds[i]) for i, name in zip((ctx.active_id, new_id), VERSIONS)], "model_id long, version string, threshold double"
    )
    found = scores.groupBy("model_id").agg(
        F.sum("train").alias("train_rows"), F.sum("test").alias("test_rows"), mean("train").alias("train_error"), mean("test").alias("test_error")
    )
    return found.join(names, "model_id").select("version", "train_rows", "test_rows", "train_error", "test_error", "threshold")


def retrain_active_model_job(spark: SparkSession, root: str) -> DataFrame:
    """The active model and its retrained version on processed and on later uploads."""
    processed = read_table(spark, root, PROCESSED_FILES_TABLE)
    return retrain_active_model(ScoringContext(spark, root), upload_lines(spark, root), processed, new_folder(spark, "retrained-model"))
