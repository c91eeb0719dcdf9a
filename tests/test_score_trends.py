"""Thresholds and shifts over time against plain counts."""

import datetime
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from anomalog.operators.score_history import daily_summaries, rolling_thresholds, score_shift, threshold_between
from anomalog.plans import log_reports, trend_jobs, upload_jobs
from anomalog.sources.logs import read_log_records
from table_folders import data_dir

FIRST = datetime.date(2026, 3, 1)


def day(n):
    return FIRST + datetime.timedelta(days=n)


def in_rank(threshold, scores):
    scores = sorted(scores)
    n = len(scores)
    return threshold in scores and bisect_right(scores, threshold) >= 0.89 * n and bisect_left(scores, threshold) <= 0.91 * n


def plain_shift(scores, reference):
    scores, reference = sorted(scores), sorted(reference)
    return max(abs(bisect_right(scores, x) / len(scores) - bisect_right(reference, x) / len(reference)) for x in {*scores, *reference})


def test_windows_skip_missing_days_and_keep_their_rank(spark):
    rng = random.Random(3)
    sizes = {0: 1, 1: 3, 2: 30_000, 5: 10, 15: 2, 16: 7}
    scores = {d: [round(rng.random() ** 3, 4) for _ in range(n)] for d, n in sizes.items()}
    rows = [(day(d), s) for d, own in scores.items() for s in own]
    df = spark.createDataFrame(rows, "day date, recon_error double").repartition(5)
    summaries = daily_summaries(df).persist()
    got = {r.day: r for r in rolling_thresholds(summaries).collect()}
    windows = {day(d): [s for b in range(d - 7, d) for s in scores.get(b, [])] for d in range(30)}
    assert {d: r.window_rows for d, r in got.items()} == {d: len(w) for d, w in windows.items() if w}
    assert all(in_rank(r.threshold, windows[d]) for d, r in got.items())
    assert in_rank(threshold_between(summaries, day(2), day(15)), scores[2] + scores[5] + scores[15])
    assert threshold_between(summaries, day(6), day(14)) is None


def test_shift_of_ties_gaps_and_single_values(spark):
    rng = random.Random(4)
    reference = [rng.choice([0.1, 0.2, 0.25, 0.9, rng.random()]) for _ in range(900)]
    days = {day(0): reference * 2, day(1): [0.2], day(2): [5.0] * 3, day(3): [rng.random() ** 2 for _ in range(700)], day(4): [0.0, 0.25, 0.25]}
    rows = [(d, s) for d, own in days.items() for s in own]
    scores = spark.createDataFrame(rows, "day date, recon_error double").groupBy("day", "recon_error").agg(F.count("*").alias("n"))
    known = spark.createDataFrame([(s,) for s in reference], "recon_error double").groupBy("recon_error").agg(F.count("*").alias("n"))
    got = {r.day: r.shift for r in score_shift(scores, known).collect()}
    assert got.keys() == days.keys() and got[day(0)] == 0
    assert all(abs(got[d] - plain_shift(own, reference)) < 1e-12 for d, own in days.items())
    assert {r.shift for r in score_shift(scores, known.limit(0)).collect()} == {None}
    assert score_shift(scores.limit(0), known).count() == 0


def test_jobs_follow_from_the_scored_rows(spark):
    root = data_dir("sf0.01")
    days = {r.log_id: r.event_time.date() for r in read_log_records(spark, root).select("log_id", "event_time").collect()}
    logs = defaultdict(list)
    for r in log_reports.score_log_records_job(spark, root).where("recon_error is not null").collect():
        logs[days[r.log_id]].append(r.recon_error)
    windows = {d: [s for n in range(1, 8) for s in logs.get(d - datetime.timedelta(days=n), [])] for d in logs}
    got = trend_jobs.rolling_thresholds_job(spark, root).collect()
    assert {r.day for r in got} == {d for d, w in windows.items() if w}
    for r in got:
        assert in_rank(r.threshold, windows[r.day])
        assert (r.window_rows, r.scored, r.flagged) == (len(windows[r.day]), len(logs[r.day]), sum(s > r.threshold for s in logs[r.day]))

    reference = [s for own in logs.values() for s in own]
    drift = trend_jobs.upload_score_drift_job(spark, root).collect()
    assert sum(r.flagged for r in drift) == upload_jobs.score_upload_folder_job(spark, root).count()
    assert sum(r.scored for r in drift) == sum(r.scored for r in upload_jobs.per_file_summary_job(spark, root).collect())
    assert reference and all(0 <= r.shift <= 1 and r.mean_error > 0 for r in drift)
