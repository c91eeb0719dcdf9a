"""Incidents against a plain sort of each service's anomalies."""

import datetime
import random
from anomalog.plans import log_reports
from table_folders import data_dir

HALF_HOUR = datetime.timedelta(minutes=30)


def plain_incidents(rows):
    found = []
    for service in {r[0] for r in rows}:
        group = None
        for _, at, request, error in sorted((r for r in rows if r[0] == service), key=lambda r: r[1]):
            if group is None or at - group[2] > HALF_HOUR:
                group = [service, at, at, 0, set(), 0.0]
                found.append(group)
            group[2], group[3], group[5] = at, group[3] + 1, max(group[5], error)
            group[4] |= {request} - {None}
    return sorted((str(s), a, b, n, len(r), e) for s, a, b, n, r, e in found)


def test_incidents_of_the_log_table(spark):
    root = data_dir("sf0.01")
    ids = {r.log_id for r in log_reports.score_log_records_job(spark, root).where("is_anomaly").collect()}
    rows = {r.log_id: (r.service, r.event_time, r.request_id, r.recon_error) for r in log_reports.threshold_filter_rows_job(spark, root).collect()}
    assert set(rows) == ids
    got = log_reports.anomaly_incidents_job(spark, root).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == plain_incidents(list(rows.values()))
