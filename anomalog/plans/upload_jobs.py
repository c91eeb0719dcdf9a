"""Jobs over the uploads folder: loading, quarantine, lineage, re-uploads,
scoring with the saved active model, and the committed-file record.

The folder is given as lines, ``(file_name, line_no, line)``. Everything is
parsed with column expressions; per-file facts (header layout, counts) are
one small row per file, joined back by file name.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalog.functions.keys import stable_row_id
from anomalog.functions.text import normalize_message
from anomalog.operators.scoring import flag
from anomalog.plans.common import ScoringContext
from anomalog.session import checkpoint_dir
from anomalog.sources.logs import LOG_COLUMNS
from anomalog.sources.scoring_log import ANOMALY_COLUMNS, ScoringLog
from anomalog.sources.tables import (
    ANOMALY_HISTORY_TABLE,
    PROCESSED_FILES_TABLE,
    UPLOAD_LINES_TABLE,
    read_table,
)
from anomalog.sources.uploads import (
    file_layouts,
    header_report,
    layouts_fit_broadcast,
    parse_upload_lines,
    quarantined_lines,
    valid_upload_rows,
)

DEFAULT_PREFIX = "uploads/"
ARRIVAL_PATTERN = "-([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})-"


@dataclass
class UploadBatch:
    """Parsed upload lines, shared by the jobs that need several views of them."""

    lines: DataFrame

    @cached_property
    def parsed(self) -> DataFrame:
        broadcast = layouts_fit_broadcast(self.lines)
        return parse_upload_lines(self.lines, file_layouts(self.lines), broadcast_layouts=broadcast)

    @property
    def valid(self) -> DataFrame:
        return valid_upload_rows(self.parsed)

    @property
    def quarantined(self) -> DataFrame:
        return quarantined_lines(self.parsed)


def upload_lines(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    lines = read_table(spark, root, UPLOAD_LINES_TABLE)
    if prefix is not None:
        lines = lines.where(F.col("file_name").startswith(prefix))
    return lines


def parse_upload_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Every valid data line of every uploaded file, bound by header name."""
    return UploadBatch(upload_lines(spark, root)).valid


def quarantine_bad_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Data lines that could not be loaded, with the first failing check."""
    return UploadBatch(upload_lines(spark, root)).quarantined


def quarantine_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable lines per file and reason, with the arrival time in the file's name."""
    found = quarantine_bad_lines_job(spark, root).groupBy("file_name", "reason").agg(F.count("*").alias("bad_lines"))
    part = lambda i: F.try_to_number(F.regexp_extract("file_name", ARRIVAL_PATTERN, i), F.lit("9999")).cast("int")
    arrived_at = F.try_make_timestamp(*(part(i) for i in range(1, 7)), F.lit("UTC"))
    return found.select("file_name", "reason", arrived_at.alias("arrived_at"), "bad_lines")


def upload_header_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Per file: index column, byte-order mark, CRLF endings, column order, data lines."""
    return header_report(upload_lines(spark, root))


def folder_scan_lineage_job(spark: SparkSession, root: str) -> DataFrame:
    """Per file: rows loaded, rows rejected and the loaded rows' event time range."""
    lines = upload_lines(spark, root)
    parsed = UploadBatch(lines).parsed
    valid = F.col("reason").isNull()
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.when(valid, 1)).alias("valid_rows"),
        F.count(F.when(~valid, 1)).alias("rejected_rows"),
        F.min(F.when(valid, F.col("event_time"))).alias("min_event_time"),
        F.max(F.when(valid, F.col("event_time"))).alias("max_event_time"),
    )
    files = lines.select("file_name").distinct()
    return files.join(per_file, "file_name", "left").select(
        "file_name",
        F.coalesce("valid_rows", F.lit(0)).cast("bigint").alias("valid_rows"),
        F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows"),
        "min_event_time",
        "max_event_time",
    )


def duplicate_upload_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Files whose lines repeat an earlier-named file's lines exactly.

    Each file gets a fingerprint (line count and two independent sums of
    per-line hashes of ``(line_no, line)``), computed without ordering or
    gathering a file's lines. Files sharing a fingerprint are candidates; each
    candidate is then checked line by line against its group's original only.
    """
    lines = upload_lines(spark, root).select("file_name", "line_no", "line")
    h1 = F.xxhash64(F.lit(1), "line_no", "line").cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit(2), "line_no", "line").cast("decimal(38,0)")
    prints = lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"), F.sum(h1).alias("s1"), F.sum(h2).alias("s2")
    )
    originals = prints.groupBy("n_lines", "s1", "s2").agg(
        F.min("file_name").alias("original_file"), F.count("*").alias("copies")
    ).where(F.col("copies") > 1)
    candidates = prints.join(originals, ["n_lines", "s1", "s2"]).where(
        F.col("file_name") != F.col("original_file")
    ).select("file_name", "original_file", "n_lines")
    mine = lines.join(candidates.select("file_name", "original_file"), "file_name")
    theirs = lines.select(
        F.col("file_name").alias("original_file"), "line_no", F.col("line").alias("original_line")
    )
    matched = (
        mine.join(theirs, ["original_file", "line_no"])
        .where(F.col("line") == F.col("original_line"))
        .groupBy("file_name")
        .agg(F.count("*").alias("matched"))
    )
    return (
        candidates.join(matched, "file_name")
        .where(F.col("matched") == F.col("n_lines"))
        .select("file_name", "original_file", "n_lines")
    )


def stable_row_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """A rerun-stable 64-bit id for every loaded upload row."""
    valid = UploadBatch(upload_lines(spark, root)).valid
    return valid.select("file_name", "line_no", stable_row_id(F.col("file_name"), F.col("line_no")).alias("row_id"))


def scorable_upload_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Loaded upload rows with a message: the key and the raw message."""
    valid = UploadBatch(upload_lines(spark, root)).valid
    return valid.where(F.col("message").isNotNull()).select("file_name", "line_no", "message")


def score_uploads(ctx: ScoringContext, valid: DataFrame) -> DataFrame:
    """Loaded rows with a message and a cached vector, with the active model's score.

    Columns: ``file_name, line_no``, the eight log columns as read,
    ``text_id``, ``recon_error`` and ``is_anomaly``.
    """
    rows = valid.where(F.col("message").isNotNull()).withColumn("norm", normalize_message(F.col("message")))
    scored = ctx.score_rows(rows, how="inner")
    return scored.withColumn("is_anomaly", flag(F.col("recon_error"), ctx.threshold)).drop("norm")


def anomalous_uploads(ctx: ScoringContext, valid: DataFrame) -> DataFrame:
    """Flagged upload rows: ``file_name, line_no``, the log columns as read, ``recon_error``."""
    scored = score_uploads(ctx, valid)
    return scored.where(F.col("is_anomaly")).select(*ANOMALY_COLUMNS)


def run_upload_scoring(ctx: ScoringContext, lines: DataFrame, output: str, history: DataFrame | None = None) -> str:
    """Score the upload files that ``output`` has no record of, append what is found, and return the run's id.

    Anomalies, quarantined lines and the names of all scored files are written
    first; one commit row then makes them count, all together. A run that
    fails before it leaves nothing that readers see, and its files are scored
    again. With ``history`` (anomalies known from elsewhere), rows equal to a
    known one, or to an earlier new one, are not appended.
    """
    log = ScoringLog(ctx.spark, output)
    pending = lines.join(log.files().select("file_name"), "file_name", "left_anti")
    batch = UploadBatch(pending)
    batch.parsed.persist()
    try:
        found = anomalous_uploads(ctx, batch.valid)
        if history is not None:
            known = history.select(*LOG_COLUMNS).unionAll(log.anomalies().select(*LOG_COLUMNS))
            found = merge_new_anomalies(found, known)
        return log.append(found, batch.quarantined, pending.select("file_name").distinct())
    finally:
        batch.parsed.unpersist()


def _appended(ctx: ScoringContext, lines: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """The anomalies that a run over ``lines`` appends to a new output in the shared folder."""
    output = f"{checkpoint_dir(ctx.spark)}/upload-scoring-{uuid.uuid4().hex}"
    run_upload_scoring(ctx, lines, output, history)
    return ScoringLog(ctx.spark, output).anomalies().select(*ANOMALY_COLUMNS)


def score_upload_folder_job(spark: SparkSession, root: str) -> DataFrame:
    """Every upload row the active model flags, re-uploads counted again, as appended to the output."""
    return _appended(ScoringContext(spark, root), upload_lines(spark, root))


def score_path_request_job(spark: SparkSession, root: str, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """Flagged rows of the upload files whose name starts with ``prefix``, as appended to the output.

    A request without a prefix is rejected before anything is read. The
    prefix filter reaches the Parquet scan.
    """
    if prefix is None or not isinstance(prefix, str):
        raise ValueError("a scoring request needs a path prefix")
    return _appended(ScoringContext(spark, root), upload_lines(spark, root, prefix))


def handle_score_request(spark: SparkSession, root: str, request: dict, output: str) -> dict:
    """Answer a scoring request ``{"filePath": prefix}`` by appending to ``output``.

    Replies ``{"status": "success", "anomalies": n}``, with the number of rows
    appended, or ``{"status": "error", "message": ...}``; a request without a
    path is rejected before any data is read.
    """
    prefix = request.get("filePath") if isinstance(request, dict) else None
    if not prefix or not isinstance(prefix, str):
        return {"status": "error", "message": "filePath is required"}
    try:
        run_id = run_upload_scoring(ScoringContext(spark, root), upload_lines(spark, root, prefix), output)
        n = ScoringLog(spark, output).anomalies().where(F.col("run_id") == run_id).count()
    except Exception as exc:  # reported to the caller rather than raised
        return {"status": "error", "message": str(exc)}
    return {"status": "success", "anomalies": n}


def per_file_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per upload file: rows loaded, rows scored and rows flagged."""
    ctx = ScoringContext(spark, root)
    lines = upload_lines(spark, root)
    rows = UploadBatch(lines).valid.withColumn("norm", normalize_message(F.col("message")))
    error = F.col("recon_error")
    counts = ctx.score_rows(rows).groupBy("file_name").agg(
        F.count("*").alias("loaded"), F.count(error).alias("scored"), F.count_if(flag(error, ctx.threshold)).alias("anomalies")
    )
    files = lines.select("file_name").distinct().join(counts, "file_name", "left")
    return files.select("file_name", *(F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in ("loaded", "scored", "anomalies")))


def upload_missing_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Masked upload messages with no usable cached vector: rows and files."""
    ctx = ScoringContext(spark, root)
    valid = UploadBatch(upload_lines(spark, root)).valid.where(F.col("message").isNotNull())
    rows = valid.withColumn("norm", normalize_message(F.col("message")))
    per_text = rows.groupBy("norm").agg(F.count("*").alias("rows"), F.count_distinct("file_name").alias("files"))
    covered = ctx.small(ctx.active_lookup.select(F.col("text").alias("norm")))
    return per_text.join(covered, "norm", "left_anti").select(F.col("norm").alias("text"), "rows", "files")


def retire_committed_uploads_job(spark: SparkSession, root: str) -> DataFrame:
    """Upload files the scoring job has committed, which may be archived or deleted."""
    lines = upload_lines(spark, root).groupBy("file_name").agg(F.count("*").alias("n_lines"))
    committed = read_table(spark, root, PROCESSED_FILES_TABLE).select("file_name", "batch_id", "committed_at")
    return committed.join(lines, "file_name").select("file_name", "batch_id", "committed_at", "n_lines")


def restart_upload_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    """Flagged rows of the upload files not yet committed when scoring stopped, as appended to the output."""
    committed = read_table(spark, root, PROCESSED_FILES_TABLE).select("file_name")
    pending = upload_lines(spark, root).join(committed, "file_name", "left_anti")
    return _appended(ScoringContext(spark, root), pending)


def merge_new_anomalies(new_rows: DataFrame, history: DataFrame) -> DataFrame:
    """New anomalies not already in the output, nor repeated by an earlier new row.

    Rows compare null-safely on the eight log columns. Among equal new rows
    the first by ``(file_name, line_no)`` is kept; rows equal to one already
    in ``history`` are dropped. Applying the result and merging again adds
    nothing.
    """
    first = new_rows.groupBy(*LOG_COLUMNS).agg(
        F.min(F.struct("file_name", "line_no", "recon_error")).alias("k")
    ).select(*LOG_COLUMNS, "k.file_name", "k.line_no", "k.recon_error")
    seen = history.select(*LOG_COLUMNS)
    cond = [first[c].eqNullSafe(seen[c]) for c in LOG_COLUMNS]
    return first.join(seen, cond, "left_anti").select("file_name", "line_no", *LOG_COLUMNS, "recon_error")


def merge_new_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    """Upload anomalies appended so that reruns and re-uploads add nothing twice."""
    history = read_table(spark, root, ANOMALY_HISTORY_TABLE)
    return _appended(ScoringContext(spark, root), upload_lines(spark, root), history)
