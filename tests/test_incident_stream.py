"""Incidents kept by the upload stream against a plain sort of each service's anomalies."""

import datetime
import random

from pyspark.sql import functions as F

from anomalog.plans.common import ScoringContext
from anomalog.plans.upload_jobs import UploadBatch, anomalous_uploads, upload_lines
from anomalog.streaming.incident_stream import changed_incidents, incident_changes, latest_incidents, sessions, start_incidents, with_open
from anomalog.streaming.upload_stream import LISTING_TASKS_PER_CORE, start_quarantine
from table_folders import data_dir

GAP = datetime.timedelta(minutes=30)


def plain_incidents(rows, latest):
    """``rows`` are (service, event_time, file_name, recon_error)."""
    found = []
    for service in {r[0] for r in rows}:
        group = None
        for _, at, name, error in sorted((r for r in rows if r[0] == service), key=lambda r: r[1]):
            if group is None or at - group[2] > GAP:
                group = [service, at, at, 0, set(), 0.0]
                found.append(group)
            group[2], group[3], group[5] = at, group[3] + 1, max(group[5], error)
            group[4].add(name)
    return sorted(((s, a, b, n, len(names), e, latest - b <= GAP) for s, a, b, n, names, e in found), key=repr)


def test_gaps_of_exactly_half_an_hour_join_and_null_is_a_service(spark):
    rng, start = random.Random(4), datetime.datetime(2026, 3, 2, 20)
    steps = [datetime.timedelta(0), GAP, GAP + datetime.timedelta(microseconds=1)]
    rows, at = [], start
    for _ in range(200):
        at += rng.choice(steps)
        rows.append((rng.choice(["a", "a ", None]), at, rng.choice("xyz"), rng.random(), rng.random() < 0.7))
    df = spark.createDataFrame(rows, "service string, event_time timestamp, file_name string, recon_error double, is_anomaly boolean").repartition(5)
    want = plain_incidents([r[:4] for r in rows if r[4]], at)
    assert sorted(map(tuple, with_open(sessions(df)).collect()), key=repr) == want
    assert with_open(sessions(df.limit(0))).count() == 0


def test_changes_name_what_opened_grew_and_closed(spark):
    def table(*rows):
        times = [(s, datetime.datetime(2026, 3, 2, 0, a), datetime.datetime(2026, 3, 2, 0, b), n, 1, 0.5, o) for s, a, b, n, o in rows]
        return spark.createDataFrame(times, "service string, started_at timestamp, ended_at timestamp, anomalies long, files long, peak_error double, is_open boolean")

    before = table(("same", 0, 5, 2, True), ("joined", 0, 5, 2, False), ("joined", 40, 45, 3, True), (None, 0, 5, 2, True))
    after = table(("same", 0, 5, 2, True), ("joined", 0, 45, 6, True), (None, 0, 5, 2, False), ("new", 7, 7, 1, True))
    got = {(r.service, r.anomalies, r.change) for r in changed_incidents(before, after).collect()}
    assert got == {("joined", 6, "changed"), (None, 2, "closed"), ("new", 1, "opened")}


def test_stream_equals_batch_after_restarts_and_late_files(spark, tmp_path):
    root = data_dir("sf0.001")
    ctx = ScoringContext(spark, root)
    files = {}
    for r in upload_lines(spark, root).orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append(r.line or "")
    names = sorted(files)
    random.Random(1).shuffle(names)  # files arrive out of order
    drop, out = tmp_path / "drop" / "uploads", str(tmp_path / "out")
    drop.mkdir(parents=True)
    for wave in (names[::2], names[1::2], []):
        for name in wave:
            (tmp_path / "drop" / name).write_text("\n".join(files[name]), encoding="utf-8", newline="")
        start_incidents(ctx, str(drop), out, str(tmp_path / "checkpoint"), name_relative_to=str(tmp_path / "drop"), available_now=True).awaitTermination()

    valid = UploadBatch(upload_lines(spark, root)).valid
    rows = [(r.service, r.event_time, r.file_name, r.recon_error) for r in anomalous_uploads(ctx, valid).collect()]
    want = plain_incidents(rows, valid.agg(F.max("event_time")).first()[0])
    assert sorted(map(tuple, latest_incidents(spark, out).collect()), key=repr) == want
    changes = incident_changes(spark, out)
    assert {r.batch_id for r in changes.collect()} == {0, 1}
    last = {(r.service, r.started_at): r.anomalies for r in changes.orderBy("batch_id").collect()}
    assert all(last[service, start] == n for service, start, _, n, *_ in want)


def test_a_task_looks_up_many_files(spark, tmp_path):
    most = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    (tmp_path / "uploads").mkdir()
    for number in range(most + 40):
        (tmp_path / "uploads" / f"{number}.csv").write_text("Timestamp,Message\nno time,text")
    query = start_quarantine(spark, str(tmp_path / "uploads"), str(tmp_path / "out"), str(tmp_path / "checkpoint"), available_now=True)
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(job).stageIds]
    assert 0 < max(tracker.getStageInfo(stage).numTasks for stage in stages) <= most
    assert spark.read.parquet(str(tmp_path / "out")).count() == most + 40
