"""Continuous scoring of files dropped into the uploads folder.

The folder is a Structured Streaming file source read whole-file, so each
file's header arrives with its lines and no stream-to-stream join is needed.
Rows are scored by a stream-static join against the scored-text table, which
is computed once and cached for the life of the query (the model and
threshold are fixed while it runs). The file sink and the checkpoint's file
log make every row land exactly once across batches, stops and restarts;
late rows are scored like any other, since no window or watermark applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from anomalog.functions.text import normalize_message
from anomalog.operators.scoring import flag
from anomalog.plans.common import ScoringContext
from anomalog.sources.csv_io import CSV_OPTIONS
from anomalog.sources.logs import LOG_COLUMNS
from anomalog.sources.uploads import lines_of_files, parse_upload_lines, quarantined_lines, valid_upload_rows

TRIGGER_INTERVAL = "3 minutes"
# Most tasks among which Spark deals the files of a micro-batch when it looks them up.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 4


def look_up_files_in_few_tasks(spark: SparkSession) -> None:
    """Let each task look up many of a micro-batch's files, for as long as ``spark`` lives.

    By default every file gets a task of its own, which takes far longer to
    start than the file to look up, and a restart looks up the last batch again.
    A lower setting stays as it is.
    """
    most = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    spark.conf.set(LISTING_TASKS, str(min(most, int(spark.conf.get(LISTING_TASKS)))))


def upload_lines_stream(spark: SparkSession, folder: str, name_relative_to: str | None = None,
                        max_files_per_trigger: int | None = None, clean_source: str | None = None,
                        archive_dir: str | None = None) -> DataFrame:
    """A stream of ``(file_name, line_no, line)`` plus each file's header layout.

    ``clean_source`` (``archive`` or ``delete``) lets Spark retire files after
    their batch is committed; ``archive`` moves them to ``archive_dir``.
    """
    look_up_files_in_few_tasks(spark)
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if clean_source:
        reader = reader.option("cleanSource", clean_source)
        if archive_dir:
            reader = reader.option("sourceArchiveDir", archive_dir)
    files = reader.load(folder).select(F.col("_metadata.file_path").alias("path"), "value")
    return lines_of_files(files, name_relative_to)


def scored_upload_rows(ctx: ScoringContext, lines: DataFrame) -> DataFrame:
    """Loaded rows with a message and a cached vector, scored (batch or stream)."""
    valid = valid_upload_rows(parse_upload_lines(lines))
    rows = valid.where(F.col("message").isNotNull()).withColumn("norm", normalize_message(F.col("message")))
    scored = ctx.score_rows(rows, how="inner").drop("norm")
    return scored.withColumn("is_anomaly", flag(F.col("recon_error"), ctx.threshold))


def trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_upload_scoring(ctx: ScoringContext, folder: str, output_dir: str, checkpoint_dir: str,
                         name_relative_to: str | None = None, available_now: bool = False,
                         interval: str = TRIGGER_INTERVAL, max_files_per_trigger: int | None = None,
                         clean_source: str | None = None, archive_dir: str | None = None) -> StreamingQuery:
    """Append the anomalies of newly arrived files to ``output_dir`` as headered CSV."""
    ctx.active_lookup.persist()
    lines = upload_lines_stream(ctx.spark, folder, name_relative_to, max_files_per_trigger, clean_source, archive_dir)
    anomalies = scored_upload_rows(ctx, lines).where(F.col("is_anomaly")).select(
        "file_name", "line_no", *LOG_COLUMNS, "recon_error"
    )
    writer = (
        anomalies.writeStream.format("csv").options(**CSV_OPTIONS).outputMode("append")
        .option("checkpointLocation", checkpoint_dir).option("path", output_dir)
    )
    return trigger(writer, available_now, interval).start()


def start_quarantine(spark: SparkSession, folder: str, output_dir: str, checkpoint_dir: str,
                     name_relative_to: str | None = None, available_now: bool = False,
                     interval: str = TRIGGER_INTERVAL) -> StreamingQuery:
    """Append lines that cannot be loaded, with their reason, to their own table."""
    lines = upload_lines_stream(spark, folder, name_relative_to)
    bad = quarantined_lines(parse_upload_lines(lines))
    writer = (
        bad.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint_dir).option("path", output_dir)
    )
    return trigger(writer, available_now, interval).start()


def start_anomaly_counts(ctx: ScoringContext, folder: str, counts_dir: str, checkpoint_dir: str,
                         name_relative_to: str | None = None, available_now: bool = False,
                         interval: str = TRIGGER_INTERVAL) -> StreamingQuery:
    """Running scored and anomaly counts per service, kept in checkpointed state.

    Each micro-batch adds its updated counts to ``counts_dir`` as one file, so
    readers never find a half-written table; see ``latest_counts``.
    """
    ctx.active_lookup.persist()
    lines = upload_lines_stream(ctx.spark, folder, name_relative_to)
    counts = scored_upload_rows(ctx, lines).groupBy("service").agg(
        F.count("*").alias("scored"), F.count(F.when(F.col("is_anomaly"), 1)).alias("anomalies")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).repartition(1).write.mode("append").parquet(counts_dir)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    return trigger(writer, available_now, interval).start()


def latest_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """``service, scored, anomalies`` as of the last finished micro-batch.

    A batch that was replayed after a failure wrote the same rows twice; they
    count once.
    """
    counts = spark.read.parquet(counts_dir)
    last = counts.agg(F.max("batch_id")).first()[0]
    return counts.where(F.col("batch_id") == last).drop("batch_id").distinct()
