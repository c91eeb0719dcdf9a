"""Intermediate tables that several jobs read, kept where every executor sees them."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from anomalog.session import checkpoint_dir, ship_package

# Rows that Spark hands to a Python worker at a time. Texts can be long, so
# this is less than Spark's default; it bounds the memory of both sides.
ROWS_PER_BATCH = 1_000


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on executors and keep batches of texts small."""
    ship_package(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    current = int(spark.conf.get(setting, "0"))
    if not 0 < current <= ROWS_PER_BATCH:
        spark.conf.set(setting, str(ROWS_PER_BATCH))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; a local session without one gets a temporary folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext._jsc.sc().getCheckpointDir().isDefined()
    if not configured and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="anomalog-shared-"))
    return checkpoint_dir(spark)


def written(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts lineage: what follows reads files that outlive any executor.
    The cluster's clean-up of the checkpoint folder removes them.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
