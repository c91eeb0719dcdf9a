"""Feature jobs over the historical log table: masking, durations, model text,
the hold-out split and profiles of the raw fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalog.functions.keys import split_bucket, split_side
from anomalog.functions.text import normalize_message, parse_duration
from anomalog.operators.features import prepare_logs, training_rows, with_model_text
from anomalog.sources.logs import distinct_log_records, read_log_records

# Duration text that is a plain whole number of milliseconds.
PLAIN_MS_PATTERN = r"^[0-9]+ms$"
LATE_AFTER_SECONDS = 3600


def prepare_logs_job(spark: SparkSession, root: str) -> DataFrame:
    """Every log row, copies included, with the message masked and ``time_val``."""
    return prepare_logs(read_log_records(spark, root))


def normalize_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct log row: the stored message and its masked form."""
    logs = distinct_log_records(read_log_records(spark, root).select("log_id", "message"))
    return logs.select("log_id", "message", normalize_message(F.col("message")).alias("normalised"))


def parse_durations_job(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct log row: the duration text and the milliseconds read from it."""
    logs = distinct_log_records(read_log_records(spark, root).select("log_id", "time_taken"))
    return logs.select("log_id", "time_taken", parse_duration(F.col("time_taken")).alias("time_val"))


def _distinct_training_rows(spark: SparkSession, root: str) -> DataFrame:
    cols = ["log_id", "log_level", "service", "message", "time_taken"]
    logs = distinct_log_records(read_log_records(spark, root).select(*cols))
    return training_rows(prepare_logs(logs))


def training_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct log row the model can use: id, level, service, masked message, duration."""
    return _distinct_training_rows(spark, root)


def compose_model_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The encoder text of each training row, with the duration field."""
    return with_model_text(_distinct_training_rows(spark, root)).select("log_id", "text")


def compose_model_text_no_time_job(spark: SparkSession, root: str) -> DataFrame:
    """The encoder text of each training row, without the duration field."""
    return with_model_text(_distinct_training_rows(spark, root), include_time=False).select("log_id", "text")


def holdout_split_job(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Per distinct log id: its hash bucket and side of the 70/30 split."""
    ids = read_log_records(spark, root).select("log_id").distinct()
    bucket = split_bucket(F.col("log_id"), seed)
    return ids.select("log_id", bucket.alias("bucket")).withColumn("side", split_side(F.col("bucket")))


def duration_parse_failures_job(spark: SparkSession, root: str) -> DataFrame:
    """Duration texts that fall back to zero or NaN, with how many rows carry each."""
    logs = distinct_log_records(read_log_records(spark, root).select("log_id", "time_taken"))
    parsed = logs.withColumn("time_val", parse_duration(F.col("time_taken")))
    t, v = F.col("time_taken"), F.col("time_val")
    fails = t.isNull() | (((v == 0.0) | F.isnan(v)) & ~t.rlike(PLAIN_MS_PATTERN))
    return (
        parsed.where(fails)
        .groupBy("time_taken")
        .agg(F.count("*").alias("rows"), F.first("time_val").alias("time_val"))
    )


def distinct_model_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Per service: training rows, distinct composed texts and distinct masked messages."""
    rows = with_model_text(_distinct_training_rows(spark, root))
    return rows.groupBy("service").agg(
        F.count("*").alias("rows"),
        F.count_distinct("text").alias("composed_texts"),
        F.count_distinct("message").alias("messages"),
    )


def dedupe_log_records_job(spark: SparkSession, root: str) -> DataFrame:
    """The log table with copies of a twice-shipped row removed."""
    return distinct_log_records(read_log_records(spark, root))


def late_arrivals_job(spark: SparkSession, root: str, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per service with late rows: rows, late rows and the largest delay in seconds."""
    logs = distinct_log_records(read_log_records(spark, root).select("log_id", "service", "event_time", "arrived_at"))
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("event_time")
    late = delay_us > F.lit(late_after_seconds * 1_000_000)
    return (
        logs.groupBy("service")
        .agg(
            F.count("*").alias("rows"),
            F.count(F.when(late, 1)).alias("late"),
            F.max(F.floor(delay_us / F.lit(1_000_000))).cast("bigint").alias("max_delay_seconds"),
        )
        .where(F.col("late") > 0)
    )


def utc_date(ts_col) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts_col) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts_col) -> F.Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts_col) / F.lit(3600)) * F.lit(3600))


def approx_distinct_users_job(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per service and UTC day (HyperLogLog++ sketches).

    Copies do not change a distinct count, so no de-duplication is needed.
    """
    logs = read_log_records(spark, root).select("service", "event_time", "user_name")
    return logs.groupBy("service", utc_date(F.col("event_time")).alias("day")).agg(
        F.approx_count_distinct("user_name", rsd).alias("users_estimate")
    )
