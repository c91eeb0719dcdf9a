"""Feature preparation: normalised messages, durations, the split and model text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anomalog.functions.keys import DEFAULT_SEED, TRAIN_PERCENT, split_bucket, split_side
from anomalog.functions.text import (
    NULL_MESSAGE_TEXT,
    compose_text,
    normalize_message,
    parse_duration,
    with_python_float_text,
)


def prepare_logs(logs: DataFrame, null_text: str | None = NULL_MESSAGE_TEXT) -> DataFrame:
    """Mask the message in place and add ``time_val``; other columns pass through."""
    return logs.withColumns(
        {
            "message": normalize_message(F.col("message"), null_text),
            "time_val": parse_duration(F.col("time_taken")),
        }
    )


def with_split(df: DataFrame, key: str = "log_id", seed: int = DEFAULT_SEED,
               train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add ``bucket`` and ``side`` from a hash of the key (copies share a side)."""
    bucket = split_bucket(F.col(key), seed)
    return df.withColumn("bucket", bucket).withColumn("side", split_side(F.col("bucket"), train_percent))


def complete_rows(prepared: DataFrame) -> DataFrame:
    """Rows the model can use: level and service present, duration not NaN.

    The message is never null here because a missing message has already
    become a text of its own.
    """
    return prepared.where(
        F.col("log_level").isNotNull()
        & F.col("service").isNotNull()
        & F.col("message").isNotNull()
        & ~F.isnan(F.col("time_val"))
    )


def training_rows(prepared: DataFrame) -> DataFrame:
    """The fields the model trains on, for complete rows."""
    return complete_rows(prepared).select("log_id", "log_level", "service", "message", "time_val")


def with_model_text(df: DataFrame, include_time: bool = True, out: str = "text") -> DataFrame:
    """Add the encoder text composed from level, service, duration and message."""
    if not include_time:
        return df.withColumn(out, compose_text(F.col("log_level"), F.col("service"), F.col("message")))
    widened = df.withColumn("__time_double", F.col("time_val").cast("double"))
    with_text = with_python_float_text(widened, "__time_double", "__time_text")
    return with_text.withColumn(
        out, compose_text(F.col("log_level"), F.col("service"), F.col("message"), F.col("__time_text"))
    ).drop("__time_double", "__time_text")
