"""CSV round trips, crash copies in past output, and the upload stream."""

import datetime
from table_folders import data_dir
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType
from anomalog.plans.common import ScoringContext
from anomalog.plans.upload_jobs import UploadBatch, anomalous_uploads, merge_new_anomalies, upload_lines
from anomalog.sources.logs import LOG_COLUMNS, LOG_FIELDS

SCHEMA = StructType([StructField("log_id", LongType())] + list(LOG_FIELDS.fields) + [StructField("recon_error", DoubleType())])
UTC = datetime.timezone.utc


def odd_rows():
    # Made-up log rows with the awkward values a round trip must keep.
    t = datetime.datetime(2026, 3, 2, 1, 2, 3, 456789, tzinfo=UTC)
    return [
        (1, t, "INFO", "S", "  padded, with \"quotes\"  ", 7, "User1", "1.2.3.4", "28ms", 0.1 + 0.2),
        (2, t, None, "S", "", None, None, None, None, 1e-300),
        (3, t, "warn", None, None, -1, "user2", "::1", " 5ms ", 0.0123456789012345),
        (4, t, "ERROR", "S", "ошибка 応答 \\ back\\slash", 2**31 - 1, "User3", "-", "nan", 5.0),
        (4, t, "ERROR", "S", "ошибка 応答 \\ back\\slash", 2**31 - 1, "User3", "-", "nan", 5.0),
    ]


def test_merge_is_idempotent(spark):
    root = data_dir("sf0.001")
    ctx = ScoringContext(spark, root)
    new_rows = anomalous_uploads(ctx, UploadBatch(upload_lines(spark, root)).valid)
    empty_history = new_rows.select(*LOG_COLUMNS).limit(0)
    first = merge_new_anomalies(new_rows, empty_history)
    again = merge_new_anomalies(new_rows, first.select(*LOG_COLUMNS))
    assert again.count() == 0
    assert first.count() == first.select(*LOG_COLUMNS).distinct().count()


def upload_lines_by_file(spark, root):
    files = {}
    for r in upload_lines(spark, root).orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append(r.line)
    return files
