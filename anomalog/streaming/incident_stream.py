"""Anomaly incidents that open, grow and close while upload files arrive.

A service's anomalies that follow each other closely are one incident, held
as a session in the stream's checkpointed state. No watermark applies: a row
that arrives late extends an old incident, starts one, or joins two, so the
incidents do not depend on the order of files, on batches or on restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from anomalog.functions.text import normalize_message
from anomalog.operators.scoring import flag
from anomalog.plans.common import ScoringContext
from anomalog.sources.uploads import parse_upload_lines, valid_upload_rows
from anomalog.streaming.upload_stream import TRIGGER_INTERVAL, trigger, upload_lines_stream

GAP_MINUTES = 30
INCIDENT_COLUMNS = ["service", "started_at", "ended_at", "anomalies", "files", "peak_error", "is_open"]
_STATE_SCHEMA = (
    "is_anomaly boolean, service string, started_at timestamp, ended_at timestamp, anomalies bigint, files bigint, peak_error double, batch_id bigint"
)


def sessions(scored: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Incidents of ``scored`` rows (batch or stream), and one row for all that are no anomalies.

    ``scored`` has file_name, service, event_time, recon_error and is_anomaly.
    The other rows only tell how far time has moved on. They share one session,
    which every task reduces to a single row before the shuffle.
    """
    own = {name: F.when(F.col("is_anomaly"), F.col(name)) for name in ("service", "file_name", "recon_error", "event_time")}
    at = F.coalesce(own.pop("event_time"), F.timestamp_seconds(F.lit(0)))
    rows = scored.select("is_anomaly", "event_time", at.alias("at"), *(column.alias(name) for name, column in own.items()))
    return rows.groupBy("is_anomaly", "service", F.session_window("at", f"{gap_minutes} minutes")).agg(
        F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"), F.count("*").alias("anomalies"),
        F.size(F.collect_set("file_name")).cast("bigint").alias("files"), F.max("recon_error").alias("peak_error"),
    ).drop("session_window")


def with_open(found: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """The incidents among ``sessions``; those that a row could still extend now are open."""
    latest = found.agg(F.max(F.unix_micros("ended_at"))).first()[0]
    is_open = F.unix_micros("ended_at") >= F.lit(latest).cast("bigint") - gap_minutes * 60_000_000
    return found.where("is_anomaly").withColumn("is_open", is_open).select(INCIDENT_COLUMNS)


def changed_incidents(before: DataFrame, after: DataFrame) -> DataFrame:
    """Incidents of ``after`` that differ from ``before``, with ``change``: opened, changed or closed.

    Incidents only grow, so each earlier one lies within one of ``after``. An
    incident that was over before its first row arrived counts as opened, with
    ``is_open`` false.
    """
    both = after.withColumn("_new", F.lit(True)).unionByName(before.withColumn("_new", F.lit(False)))
    order = Window.partitionBy("service").orderBy("started_at", F.desc("_new"))
    both = both.withColumn("_home", F.last(F.when(F.col("_new"), F.col("started_at")), ignorenulls=True).over(order))
    compared = both.groupBy("service", "_home").agg(
        F.max(F.when(F.col("_new"), F.struct(INCIDENT_COLUMNS))).alias("now"),
        F.sum(F.when(~F.col("_new"), F.col("anomalies"))).alias("known"),
        F.max(~F.col("_new") & F.col("is_open")).alias("was_open"),
    )
    change = (
        F.when(F.col("known").isNull(), "opened")
        .when(F.col("was_open") & ~F.col("now.is_open"), "closed")
        .when((F.col("now.anomalies") > F.col("known")) | (F.col("now.is_open") != F.col("was_open")), "changed")
    )
    return compared.select("now.*", change.alias("change")).where("change is not null")


def start_incidents(ctx: ScoringContext, folder: str, incidents_dir: str, checkpoint_dir: str,
                    name_relative_to: str | None = None, available_now: bool = False,
                    interval: str = TRIGGER_INTERVAL, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the incidents of the uploads in ``folder``, and write what each micro-batch changes.

    ``incidents_dir/state`` gets all incidents as of each batch (older batches
    may be removed, all but the last), ``incidents_dir/changes`` those that the
    batch opened, changed or closed. See ``latest_incidents`` and ``incident_changes``.
    """
    ctx.active_lookup.persist()
    lines = upload_lines_stream(ctx.spark, folder, name_relative_to, max_files_per_trigger)
    rows = valid_upload_rows(parse_upload_lines(lines)).withColumn("norm", normalize_message(F.col("message")))
    flagged = F.col("message").isNotNull() & flag(F.col("recon_error"), ctx.threshold)
    scored = ctx.score_rows(rows).withColumn("is_anomaly", F.coalesce(flagged, F.lit(False)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{incidents_dir}/state/batch_id={batch_id}")
        after = _incidents_of(ctx.spark, incidents_dir, batch_id)
        before = _incidents_of(ctx.spark, incidents_dir, batch_id - 1) if batch_id else after.limit(0)
        changed_incidents(before, after).write.mode("append").parquet(f"{incidents_dir}/changes/batch_id={batch_id}")

    writer = sessions(scored).writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    return trigger(writer, available_now, interval).start()


def _incidents_of(spark: SparkSession, incidents_dir: str, batch_id: int) -> DataFrame:
    """A batch that was replayed after a failure wrote the same rows twice; they count once."""
    state = spark.read.schema(_STATE_SCHEMA).parquet(f"{incidents_dir}/state/batch_id={batch_id}")
    return with_open(state.drop("batch_id").distinct())


def latest_incidents(spark: SparkSession, incidents_dir: str) -> DataFrame:
    """All incidents as of the last finished micro-batch."""
    state = spark.read.schema(_STATE_SCHEMA).parquet(f"{incidents_dir}/state")
    return _incidents_of(spark, incidents_dir, state.agg(F.max("batch_id")).first()[0])


def incident_changes(spark: SparkSession, incidents_dir: str) -> DataFrame:
    """What each micro-batch opened, changed or closed, with its ``batch_id``."""
    return spark.read.parquet(f"{incidents_dir}/changes").distinct()
