"""Where scoring runs append their anomalies and record the files they scored.

An output folder holds ``anomalies`` (headered CSV), ``quarantine`` and
``files``, each with one folder per run, and ``runs`` with one row per
committed run. Only what a committed run wrote is read back.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from anomalog.functions.keys import stable_row_id
from anomalog.sources.csv_io import read_csv, write_csv
from anomalog.sources.logs import LOG_COLUMNS, LOG_FIELDS

ANOMALY_COLUMNS = ["file_name", "line_no", *LOG_COLUMNS, "recon_error"]

ANOMALY_SCHEMA = StructType(
    [StructField("row_id", LongType()), StructField("file_name", StringType()), StructField("line_no", IntegerType())]
    + LOG_FIELDS.fields
    + [StructField("recon_error", DoubleType())]
)


class ScoringLog:
    """The output folder of upload scoring."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def append(self, anomalies: DataFrame, quarantined: DataFrame, files: DataFrame) -> str:
        """Write a run's results, then commit them with a single row; returns the run's id."""
        run_id = f"run-{uuid.uuid4().hex}"
        row_id = stable_row_id(F.col("file_name"), F.col("line_no")).alias("row_id")
        write_csv(anomalies.select(row_id, *ANOMALY_COLUMNS), f"{self.folder}/anomalies/run_id={run_id}")
        quarantined.write.parquet(f"{self.folder}/quarantine/run_id={run_id}")
        files.write.parquet(f"{self.folder}/files/run_id={run_id}")
        commit = self.spark.range(1, numPartitions=1).select(F.lit(run_id).alias("run_id"), F.current_timestamp().alias("committed_at"))
        commit.write.mode("append").parquet(f"{self.folder}/runs")
        return run_id

    def runs(self) -> DataFrame:
        """``run_id, committed_at`` of every committed run; none in a new folder."""
        schema = "run_id string, committed_at timestamp"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/runs")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _committed(self, part: str, schema: StructType) -> DataFrame:
        runs = self.runs()
        if runs.isEmpty():
            return self.spark.createDataFrame([], StructType(schema.fields + runs.schema.fields))
        path = f"{self.folder}/{part}"
        rows = read_csv(self.spark, path, schema) if part == "anomalies" else self.spark.read.schema(schema).parquet(path)
        return rows.join(runs, "run_id").select(*rows.columns, "committed_at")

    def anomalies(self) -> DataFrame:
        """Appended anomalies with their ``row_id``, ``run_id`` and ``committed_at``."""
        return self._committed("anomalies", ANOMALY_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Lines that could not be loaded, with the reason, ``run_id`` and ``committed_at``."""
        return self._committed("quarantine", StructType.fromDDL("file_name string, line_no int, line string, reason string"))

    def files(self) -> DataFrame:
        """Scored files, also those without anomalies: the ones that may be archived or deleted."""
        return self._committed("files", StructType.fromDDL("file_name string"))
