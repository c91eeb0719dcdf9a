"""Access to the tables a deployment keeps as Parquet, one folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LOG_TABLE = "log_records"
UPLOAD_LINES_TABLE = "upload_lines"
PROCESSED_FILES_TABLE = "processed_files"
ANOMALY_HISTORY_TABLE = "anomaly_history"
MESSAGE_VECTORS_TABLE = "message_vectors"
MODEL_REGISTRY_TABLE = "model_registry"
MODEL_WEIGHTS_TABLE = "model_weights"
ENCODER_VOCAB_TABLE = "encoder_vocab"
ENCODER_WEIGHTS_TABLE = "encoder_weights"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))
