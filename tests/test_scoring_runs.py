"""Scoring runs append once, commit as a whole, and record every file they scored."""

import pytest
from pyspark.sql import functions as F
from table_folders import data_dir

from anomalog.plans.common import ScoringContext
from anomalog.plans.upload_jobs import UploadBatch, anomalous_uploads, handle_score_request, run_upload_scoring, upload_lines
from anomalog.sources.logs import read_log_csv
from anomalog.sources.scoring_log import ANOMALY_COLUMNS, ScoringLog


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_runs_append_new_files_only(spark, tmp_path):
    ctx = ScoringContext(spark, data_dir("sf0.001"))
    lines = upload_lines(spark, ctx.root)
    last = lines.agg(F.max("file_name")).first()[0]
    log = ScoringLog(spark, str(tmp_path / "out"))
    assert log.files().count() == 0

    run_upload_scoring(ctx, lines.where(F.col("file_name") != last), log.folder)
    assert last not in {r.file_name for r in log.files().collect()}
    second = run_upload_scoring(ctx, lines, log.folder)
    assert [r.file_name for r in log.files().where(F.col("run_id") == second).collect()] == [last]
    run_upload_scoring(ctx, lines, log.folder)

    batch = UploadBatch(lines)
    assert rows(log.anomalies().select(ANOMALY_COLUMNS)) == rows(anomalous_uploads(ctx, batch.valid))
    assert rows(log.quarantined().drop("run_id", "committed_at")) == rows(batch.quarantined)
    assert rows(log.files().select("file_name")) == rows(lines.select("file_name").distinct())


def test_a_failed_run_commits_nothing(spark, tmp_path):
    ctx = ScoringContext(spark, data_dir("sf0.001"))
    log = ScoringLog(spark, str(tmp_path / "out"))
    (tmp_path / "out").mkdir()
    blocker = tmp_path / "out" / "files"
    blocker.write_text("a file where a folder belongs")
    reply = handle_score_request(spark, ctx.root, {"filePath": "uploads/"}, log.folder)
    assert reply["status"] == "error"
    assert log.anomalies().count() == log.files().count() == 0

    blocker.unlink()
    reply = handle_score_request(spark, ctx.root, {"filePath": "uploads/"}, log.folder)
    assert reply == {"status": "success", "anomalies": log.anomalies().count()} and reply["anomalies"] > 0
    assert log.anomalies().select("row_id").distinct().count() == reply["anomalies"]


@pytest.mark.parametrize("request_body", [{}, {"filePath": ""}, {"filePath": 7}, None])
def test_a_request_needs_a_path(spark, tmp_path, request_body):
    assert handle_score_request(spark, "unused", request_body, str(tmp_path))["status"] == "error"


def test_csv_values_are_bound_by_each_files_header(spark, tmp_path):
    # Made-up log files: with an index, without one, and with two columns swapped.
    (tmp_path / "a.csv").write_text(
        ",Timestamp,LogLevel,Service,Message,RequestID,User,ClientIP,TimeTaken\n"
        '0,2026-03-02T01:02:03,INFO,ServiceA,"one, two",7,User1,1.2.3.4,28ms\n'
    )
    (tmp_path / "b.csv").write_text(
        "\ufeffTimestamp,LogLevel,Service,Message,RequestID,User,ClientIP,TimeTaken\r\n"
        "2026-03-02T01:02:04,WARNING,ServiceB,three,8,User2,,5ms\r\n", newline="",
    )
    (tmp_path / "c.csv").write_text(
        "Timestamp,Service,LogLevel,Message,RequestID,User,ClientIP,TimeTaken\n"
        "2026-03-02T01:02:05,ServiceC,ERROR,four,x,User3,-,1s\n"
    )
    columns = ["log_level", "service", "message", "request_id", "user_name", "client_ip", "time_taken"]
    read = read_log_csv(spark, str(tmp_path))
    assert [tuple(r) for r in read.orderBy("event_time").select(columns).collect()] == [
        ("INFO", "ServiceA", "one, two", 7, "User1", "1.2.3.4", "28ms"),
        ("WARNING", "ServiceB", "three", 8, "User2", None, "5ms"),
        ("ERROR", "ServiceC", "four", None, "User3", "-", "1s"),
    ]
    inferred = dict(read_log_csv(spark, str(tmp_path), infer_types=True).dtypes)
    assert inferred["event_time"] == "timestamp" and inferred["request_id"] == "string"


def test_inferred_types_come_from_the_pass_that_reads_the_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Message,Service,RequestID,User,TimeTaken\n1e3,-.5,3000000000,1.2.3,nan\n7,0x1p3,4,5,+inf\n")
    read = read_log_csv(spark, str(tmp_path), infer_types=True)
    assert [dict(read.dtypes)[c] for c in ("message", "service", "request_id", "user_name", "time_taken")] == [
        "double", "double", "bigint", "string", "double"
    ]
    assert not any(str(tmp_path / "a.csv") in file for file in read.inputFiles())


def test_log_files_with_few_or_many_columns_lose_nothing(spark, tmp_path):
    (tmp_path / "few.csv").write_text("Message,Service\nfirst,A\nsecond,B\n")
    more = [f"extra{i}" for i in range(40)]
    (tmp_path / "many.csv").write_text(",".join([*more, "Message"]) + "\n" + ",".join([*"x" * 40, "third"]) + "\n")
    rows = read_log_csv(spark, str(tmp_path)).select("message", "service", "event_time").collect()
    assert sorted(tuple(r) for r in rows) == [("first", "A", None), ("second", "B", None), ("third", None, None)]
