"""Scoring jobs and reports over the historical log table.

A row's score depends only on its masked message, and copies of a row share
their message, so rows are scored through the broadcast scored-text table
without first removing copies; de-duplication by ``log_id`` happens only
where a report counts distinct rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anomalog.functions.keys import TRAIN_PERCENT, split_bucket
from anomalog.operators.features import complete_rows, prepare_logs
from anomalog.operators.history import incidents
from anomalog.operators.scoring import flag
from anomalog.operators.threshold import approx_percentile, exact_percentile, percentile_counts
from anomalog.plans.common import ScoringContext
from anomalog.plans.detection_outputs import Detection, save_detection
from anomalog.plans.log_features import utc_hour
from anomalog.sources.logs import LOG_COLUMNS, distinct_log_records
from anomalog.sources.scratch import new_folder

SWEEP_PERCENTILES = [0.5, 0.9, 0.95, 0.99]
HISTOGRAM_BIN_WIDTH = 0.001
HISTOGRAM_LAST_BIN = 20
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _scored_distinct(ctx: ScoringContext, columns: list[str]) -> DataFrame:
    """One row per distinct log id with ``columns``, ``norm`` and the active model's score."""
    need = sorted(set(columns) | {"log_id", "message"})
    rows = distinct_log_records(ctx.logs.select(*need))
    scored = ctx.score_rows(rows.withColumn("norm", F.col("message")).transform(_mask_norm))
    return scored.withColumn("is_anomaly", flag(F.col("recon_error"), ctx.threshold))


def _mask_norm(df: DataFrame) -> DataFrame:
    from anomalog.functions.text import normalize_message

    return df.withColumn("norm", normalize_message(F.col("message")))


def score_log_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct log id: the matched cached text, its score and whether it is flagged."""
    ctx = ScoringContext(spark, root)
    return _scored_distinct(ctx, ["log_id"]).select("log_id", "text_id", "recon_error", "is_anomaly")


def threshold_filter_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Log rows (copies included) scored strictly above the active threshold, as stored."""
    ctx = ScoringContext(spark, root)
    rows = ctx.normalised(["log_id", *LOG_COLUMNS])
    scored = ctx.score_rows(rows, how="inner")
    return scored.where(flag(F.col("recon_error"), ctx.threshold)).select("log_id", *LOG_COLUMNS, "recon_error")


def anomaly_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows, scored rows, flagged rows and distinct flagged ids under the active model."""
    ctx = ScoringContext(spark, root)
    scored = ctx.score_rows(ctx.normalised(["log_id", "message"]))
    flagged = flag(F.col("recon_error"), ctx.threshold)
    return scored.agg(
        F.count("*").alias("rows"),
        F.count("recon_error").alias("scored"),
        F.count(F.when(flagged, 1)).alias("flagged"),
        F.count_distinct(F.when(flagged, F.col("log_id"))).alias("distinct_flagged"),
    )


def top_distinct(df: DataFrame, key: str, order: list, k: int) -> DataFrame:
    """The first ``k`` distinct ``key`` values under ``order``, without a full shuffle.

    A distributed top-N (per-partition heaps, then a merge) over all rows is
    taken with room for copies; if copies crowd out distinct keys the room
    grows, so the result is exact whatever the number of copies.
    """
    room = max(4 * k, 64)
    while True:
        head = df.orderBy(*order).limit(room).persist()
        n_rows = head.count()
        distinct = head.select(key).distinct().count()
        if distinct >= k or n_rows < room:
            ranked = head.dropDuplicates([key]).orderBy(*order).limit(k)
            return ranked
        head.unpersist()
        room *= 4


def top_anomalies_job(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring distinct log rows, ties broken by id."""
    ctx = ScoringContext(spark, root)
    rows = ctx.normalised(["log_id", "service", "message"])
    scored = ctx.score_rows(rows, how="inner").select("log_id", "service", "message", "recon_error")
    order = [F.col("recon_error").desc(), F.col("log_id").asc()]
    top = top_distinct(scored, "log_id", order, k)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), "log_id", "service", "message", "recon_error")


def _distinct_scores(ctx: ScoringContext) -> DataFrame:
    """``log_id, recon_error`` once per scored distinct log id."""
    scored = ctx.score_rows(ctx.normalised(["log_id", "message"]), how="inner")
    return scored.select("log_id", "recon_error").dropDuplicates(["log_id"])


def threshold_sweep_job(spark: SparkSession, root: str, ps: list[float] | None = None) -> DataFrame:
    """For candidate percentiles: the exact cut over distinct scores and rows above it."""
    ctx = ScoringContext(spark, root)
    return percentile_counts(_distinct_scores(ctx), "recon_error", ps or SWEEP_PERCENTILES)


def error_histogram_job(spark: SparkSession, root: str, width: float = HISTOGRAM_BIN_WIDTH,
                        last_bin: int = HISTOGRAM_LAST_BIN) -> DataFrame:
    """Fixed-width bins of distinct-row scores; the last bin takes everything above."""
    ctx = ScoringContext(spark, root)
    scores = _distinct_scores(ctx)
    b = F.least(F.floor(F.col("recon_error") / F.lit(width)), F.lit(last_bin)).cast("int")
    return scores.groupBy(b.alias("bin")).agg(
        F.count("*").alias("rows"),
        F.min("recon_error").alias("min_error"),
        F.max("recon_error").alias("max_error"),
    )


def anomaly_rate_by_service_hour_job(spark: SparkSession, root: str) -> DataFrame:
    """Per service and UTC hour: scored rows, flagged rows and their ratio."""
    ctx = ScoringContext(spark, root)
    scored = _scored_distinct(ctx, ["service", "event_time"]).where(F.col("recon_error").isNotNull())
    out = scored.groupBy("service", utc_hour(F.col("event_time")).alias("hour")).agg(
        F.count("*").alias("scored"), F.count(F.when(F.col("is_anomaly"), 1)).alias("flagged")
    )
    return out.withColumn("rate", F.col("flagged") / F.col("scored"))


def level_service_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows, scored and flagged rows per cleaned level and service."""
    ctx = ScoringContext(spark, root)
    scored = _scored_distinct(ctx, ["log_level", "service"])
    level = F.upper(F.btrim(F.col("log_level"), F.lit(WHITE_SPACE)))
    return scored.groupBy(level.alias("level"), "service").agg(
        F.count("*").alias("rows"),
        F.count("recon_error").alias("scored"),
        F.count(F.when(F.col("is_anomaly"), 1)).alias("flagged"),
    )


def request_trace_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    """All log rows of every request that has at least one flagged row."""
    ctx = ScoringContext(spark, root)
    scored = _scored_distinct(ctx, ["request_id", "event_time", "service"]).where(F.col("request_id").isNotNull())
    scored = scored.persist()
    hot = scored.where(F.col("is_anomaly")).select("request_id").distinct()
    return scored.join(hot, "request_id", "left_semi").select(
        "request_id", "log_id", "event_time", "service", "message", "recon_error", "is_anomaly"
    )


def anomaly_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    """Episodes of anomalies per service, at most half an hour between neighbours."""
    ctx = ScoringContext(spark, root)
    return incidents(_scored_distinct(ctx, ["service", "event_time", "request_id"]).where("is_anomaly"))


def hot_user_anomalies_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` users with most flagged rows (map-side combined per user)."""
    ctx = ScoringContext(spark, root)
    scored = _scored_distinct(ctx, ["user_name"]).where(F.col("user_name").isNotNull())
    per_user = scored.groupBy("user_name").agg(
        F.count("*").alias("rows"), F.count(F.when(F.col("is_anomaly"), 1)).alias("flagged")
    ).where(F.col("flagged") > 0)
    order = [F.col("flagged").desc(), F.col("user_name").asc()]
    top = per_user.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user_name", "rows", "flagged")


def anomalous_templates_job(spark: SparkSession, root: str) -> DataFrame:
    """Masked messages the active model flags, with their rows and services."""
    ctx = ScoringContext(spark, root)
    rows = distinct_log_records(ctx.logs.select("log_id", "message", "service")).where(F.col("message").isNotNull())
    rows = rows.withColumn("norm", F.col("message")).transform(_mask_norm)
    per_text = rows.groupBy("norm").agg(F.count("*").alias("rows"), F.count_distinct("service").alias("services"))
    scored = ctx.score_rows(per_text, how="inner").where(flag(F.col("recon_error"), ctx.threshold))
    return scored.select(F.col("norm").alias("text"), "rows", "services", "recon_error")


def missing_vector_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Masked messages without a usable cached vector: how often, and since when."""
    ctx = ScoringContext(spark, root)
    rows = distinct_log_records(ctx.logs.select("log_id", "message", "event_time")).where(F.col("message").isNotNull())
    rows = rows.withColumn("norm", F.col("message")).transform(_mask_norm)
    per_text = rows.groupBy("norm").agg(F.count("*").alias("rows"), F.min("event_time").alias("first_seen"))
    covered = ctx.small(ctx.active_lookup.select(F.col("text").alias("norm")))
    return per_text.join(covered, "norm", "left_anti").select(F.col("norm").alias("text"), "rows", "first_seen")


def model_comparison_job(spark: SparkSession, root: str, old_status: str = "retired",
                         new_status: str = "active") -> DataFrame:
    """Distinct rows on which the retired and the active model disagree."""
    from anomalog.sources.models import model_id_with_status

    ctx = ScoringContext(spark, root)
    old_id = model_id_with_status(ctx.registry, old_status)
    new_id = model_id_with_status(ctx.registry, new_status)
    t_old, t_new = ctx.models[old_id].threshold, ctx.models[new_id].threshold
    lookup = ctx.all_models_lookup.where(F.col("model_id").isin(old_id, new_id))
    pivot = lookup.groupBy("text").agg(
        F.max(F.when(F.col("model_id") == old_id, F.col("recon_error"))).alias("old_error"),
        F.max(F.when(F.col("model_id") == new_id, F.col("recon_error"))).alias("new_error"),
    )
    rows = distinct_log_records(ctx.logs.select("log_id", "message")).withColumn("norm", F.col("message")).transform(_mask_norm)
    joined = rows.join(ctx.small(pivot), rows["norm"] == pivot["text"], "inner")
    old_flag = flag(F.col("old_error"), t_old)
    new_flag = flag(F.col("new_error"), t_new)
    return joined.where(old_flag != new_flag).select(
        "log_id", "old_error", "new_error", F.when(old_flag, F.lit("old")).otherwise(F.lit("new")).alias("flagged_by")
    )


def _calibration_rows(ctx: ScoringContext) -> DataFrame:
    """Prepared, complete, scored log rows (copies included) with their split side."""
    cols = ["log_id", *LOG_COLUMNS]
    prepared = prepare_logs(ctx.logs.select(*cols))
    rows = complete_rows(prepared).withColumn("bucket", split_bucket(F.col("log_id")))
    return ctx.score_rows(rows, text_col="message", how="inner")


def approx_p90_threshold_job(spark: SparkSession, root: str, p: float = 0.9) -> DataFrame:
    """An observed training-row error within 1% rank of the 90th percentile."""
    ctx = ScoringContext(spark, root)
    train = _calibration_rows(ctx).where(F.col("bucket") < 70)
    value, n = approx_percentile(train, "recon_error", p)
    return spark.createDataFrame([(n, value)], "n long, threshold double")


def calibrate_and_flag_holdout(ctx: ScoringContext, output: str, p: float = 0.9) -> Detection:
    """Set the active model's threshold at the exact percentile of training errors and flag held-out rows.

    The training rows are read once for their scores alone, which repeat as
    often as texts do; the held-out rows are then read with all columns. The
    model with its new threshold and the anomalies are saved under ``output``.
    """
    rows = _calibration_rows(ctx)
    try:
        threshold, _ = exact_percentile(rows.where(F.col("bucket") < TRAIN_PERCENT), "recon_error", p)
    except ValueError as none:
        raise ValueError("no training rows to calibrate a threshold on") from none
    held_out = rows.where((F.col("bucket") >= TRAIN_PERCENT) & flag(F.col("recon_error"), threshold))
    anomalies = held_out.select("log_id", *LOG_COLUMNS, "time_val", "recon_error", F.lit(threshold).alias("threshold"))
    settings = ctx.registry.where(F.col("model_id") == ctx.active_id).first().asDict() | {"percentile": p}
    return save_detection(ctx.spark, output, replace(ctx.active, threshold=threshold), settings, anomalies)


def calibrate_and_flag_holdout_job(spark: SparkSession, root: str) -> DataFrame:
    """Held-out rows above the exact 90th percentile of the training rows' errors."""
    return calibrate_and_flag_holdout(ScoringContext(spark, root), new_folder(spark, "calibration")).anomalies


def anomaly_csv_roundtrip_job(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Flagged log rows written as headered CSV (overwrite) and read back as declared.

    Without ``output_dir`` a fresh folder under the session's checkpoint
    folder is used.
    """
    import uuid

    from pyspark.sql.types import DoubleType, LongType, StructField, StructType

    from anomalog.session import checkpoint_dir
    from anomalog.sources.csv_io import read_csv, write_csv
    from anomalog.sources.logs import LOG_FIELDS

    if output_dir is None:
        output_dir = f"{checkpoint_dir(spark).rstrip('/')}/anomalog-csv-{uuid.uuid4().hex[:12]}"
    rows = threshold_filter_rows_job(spark, root)
    write_csv(rows, output_dir, mode="overwrite")
    schema = StructType([StructField("log_id", LongType())] + list(LOG_FIELDS.fields) + [StructField("recon_error", DoubleType())])
    return read_csv(spark, output_dir, schema)
