"""Jobs that follow scores over time: thresholds that move with traffic, and drift of uploaded rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalog.functions.text import normalize_message
from anomalog.operators.score_history import daily_summaries, flagged_by_threshold, rolling_thresholds, score_shift
from anomalog.plans.common import ScoringContext
from anomalog.plans.log_features import utc_date
from anomalog.plans.upload_jobs import UploadBatch, score_uploads, upload_lines
from anomalog.sources.logs import distinct_log_records
from anomalog.sources.scratch import stored


def _log_scores(ctx: ScoringContext) -> DataFrame:
    """day and recon_error of every distinct log row that has a score."""
    rows = distinct_log_records(ctx.logs.select("log_id", "event_time", "message")).withColumn("norm", normalize_message(F.col("message")))
    scored = ctx.score_rows(rows, how="inner").where("recon_error is not null")
    return scored.select(utc_date(F.col("event_time")).alias("day"), "recon_error")


def rolling_thresholds_job(spark: SparkSession, root: str, days: int = 7, p: float = 0.9) -> DataFrame:
    """Each day's threshold from the scores of the ``days`` days before it, and the rows above it.

    A quantile sketch is stored for each day; windows are made of those alone.
    """
    scores = stored(_log_scores(ScoringContext(spark, root)), "daily-scores")
    summaries = stored(daily_summaries(scores), "daily-summaries")
    found = flagged_by_threshold(scores, rolling_thresholds(summaries, days, p))
    return found.select("day", "window_rows", "threshold", "scored", "flagged")


def upload_score_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Per day of uploaded rows: their number, anomalies, mean score and distance from the log table's scores."""
    ctx = ScoringContext(spark, root)
    uploaded = score_uploads(ctx, UploadBatch(upload_lines(spark, root)).valid).where("recon_error is not null")
    counts = uploaded.groupBy(utc_date(F.col("event_time")).alias("day"), "recon_error").agg(
        F.count("*").alias("n"), F.count_if("is_anomaly").alias("flagged")
    )
    counts = stored(counts, "upload-scores")
    reference = stored(_log_scores(ctx).groupBy("recon_error").agg(F.count("*").alias("n")), "reference-scores")
    days = counts.groupBy("day").agg(
        F.sum("n").alias("scored"), F.sum("flagged").alias("flagged"), (F.sum(F.col("recon_error") * F.col("n")) / F.sum("n")).alias("mean_error")
    )
    return days.join(score_shift(counts, reference), "day").select("day", "scored", "flagged", "mean_error", "shift")
