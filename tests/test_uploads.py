"""Upload parsing agrees with a plain line-by-line reading of the files."""

import datetime
import re
from collections import Counter

from table_folders import data_dir
from pyspark.sql import functions as F

from anomalog.plans.upload_jobs import UploadBatch, duplicate_upload_files_job, upload_lines
from anomalog.sources.logs import CSV_HEADER_TO_COLUMN, LOG_COLUMNS
from anomalog.sources.uploads import header_report, lines_of_files, read_upload_files



def reference_parse(lines):
    """A direct reading of the upload rules, one line at a time."""
    files = {}
    for fname, no, line in lines:
        files.setdefault(fname, {})[no] = line
    valid, bad = {}, {}
    for fname, fl in files.items():
        header = fl.get(0)
        if header is None:
            continue
        header = header[:-1] if header.endswith("\r") else header
        header = header[1:] if header.startswith("\ufeff") else header
        names = header.split(",")
        for no, line in fl.items():
            if no == 0:
                continue
            text = line[:-1] if line.endswith("\r") else line
            if text == "":
                continue
            if text.count('"') % 2:
                bad[(fname, no)] = "unclosed_quote"
                continue
            fields, cur, inq = [], "", False
            for ch in text:
                if ch == '"':
                    inq = not inq
                if ch == "," and not inq:
                    fields.append(cur)
                    cur = ""
                else:
                    cur += ch
            fields.append(cur)
            if len(fields) != len(names):
                bad[(fname, no)] = "field_count"
                continue

            def value(f):
                if f == "":
                    return None
                if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
                    return f[1:-1].replace('""', '"')
                return f

            row = {}
            for h, col in CSV_HEADER_TO_COLUMN.items():
                row[col] = value(fields[names.index(h)]) if h in names else None
            ts = row["event_time"]
            parsed = None
            if ts is not None:
                for pat, fmt in ((r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?", None), (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}", "%Y-%m-%d %H:%M")):
                    if re.fullmatch(pat, ts, flags=re.ASCII):
                        try:
                            parsed = datetime.datetime.fromisoformat(ts) if fmt is None else datetime.datetime.strptime(ts, fmt)
                        except ValueError:
                            parsed = None
            if parsed is None:
                bad[(fname, no)] = "bad_timestamp"
                continue
            rid = row["request_id"]
            if rid not in (None, ""):
                if not re.fullmatch(r"[+-]?[0-9]+", rid) or not -2**31 <= int(rid) < 2**31:
                    bad[(fname, no)] = "bad_request_id"
                    continue
                row["request_id"] = int(rid)
            else:
                row["request_id"] = None
            row["event_time"] = parsed
            valid[(fname, no)] = row
    return valid, bad


def _check(spark, lines_df):
    rows = [(r.file_name, r.line_no, r.line) for r in lines_df.collect()]
    want_valid, want_bad = reference_parse(rows)
    batch = UploadBatch(lines_df)
    got_valid = {(r.file_name, r.line_no): r for r in batch.valid.collect()}
    got_bad = {(r.file_name, r.line_no): r.reason for r in batch.quarantined.collect()}
    assert got_bad == want_bad
    assert set(got_valid) == set(want_valid)
    for key, row in want_valid.items():
        got = got_valid[key]
        for col in LOG_COLUMNS:
            g = getattr(got, col)
            if col == "event_time":
                g = g.replace(tzinfo=None)
            assert g == row[col], (key, col, g, row[col])


def test_parse_matches_reference_on_tables(spark):
    for tables in ("sf0.001", "odd"):
        _check(spark, upload_lines(spark, data_dir(tables)))


def test_parse_handmade_lines(spark):
    # Made-up upload files covering each rule.
    header = ",Timestamp,LogLevel,Service,Message,RequestID,User,ClientIP,TimeTaken"
    rows = [
        ("a.csv", 0, "\ufeff" + header + "\r"),
        ("a.csv", 1, '0,2026-03-04T12:41:50.07,INFO,S,"a, ""b""  ",12,User1,1.2.3.4,28ms\r'),
        ("a.csv", 2, "1,2026-03-04 12:44,INFO,S,,,,,"),
        ("a.csv", 3, '2,2026-03-04T12:41:50,INFO,S,"unclosed,1,U,1,2ms'),
        ("a.csv", 4, "3,2026-03-04T12:41:50,INFO,S,m,1,U,1,2ms,extra"),
        ("a.csv", 5, "4,2026-02-30T12:41:50,INFO,S,m,1,U,1,2ms"),
        ("a.csv", 6, "5,2026-03-04T12:41:50,INFO,S,m,99999999999,U,1,2ms"),
        ("a.csv", 7, ""),
        ("a.csv", 8, '6,2026-03-04T12:41:50,INFO,S,"",x1,U,1,2ms'),
        ("b.csv", 0, "Timestamp,Service,LogLevel,Message,RequestID,User,ClientIP,TimeTaken"),
        ("b.csv", 1, "2026-03-04T01:02:03.123456,SvcB,WARN,hello,-7,User2,::1,5ms"),
        ("c.csv", 0, header),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    _check(spark, df)
    valid = {(r.file_name, r.line_no): r for r in UploadBatch(df).valid.collect()}
    assert valid[("a.csv", 1)].message == 'a, "b"  '
    assert valid[("a.csv", 2)].message is None
    assert valid[("b.csv", 1)].service == "SvcB" and valid[("b.csv", 1)].log_level == "WARN"
    report = {r.file_name: r for r in header_report(df).collect()}
    assert report["a.csv"].has_bom and report["a.csv"].crlf and report["a.csv"].has_index
    assert not report["b.csv"].order_ok and report["c.csv"].data_lines == 0


def test_duplicate_files_are_exact(spark):
    root = data_dir("sf0.01")
    got = {(r.file_name, r.original_file, r.n_lines) for r in duplicate_upload_files_job(spark, root).collect()}
    lines = upload_lines(spark, root).collect()
    files = {}
    for r in lines:
        files.setdefault(r.file_name, {})[r.line_no] = r.line
    by_content = {}
    for name in sorted(files):
        by_content.setdefault(tuple(sorted(files[name].items())), []).append(name)
    want = set()
    for names in by_content.values():
        for other in names[1:]:
            want.add((other, names[0], len(files[other])))
    assert got == want


def test_read_real_files(spark, tmp_path):
    # Made-up files on disk, one with a final newline.
    (tmp_path / "up").mkdir()
    (tmp_path / "up" / "x.csv").write_text("Timestamp,LogLevel,Service,Message,RequestID,User,ClientIP,TimeTaken\n2026-03-04T01:02:03,INFO,S,m,1,U,1,2ms\n")
    lines = read_upload_files(spark, str(tmp_path / "up"), name_relative_to=str(tmp_path))
    got = sorted((r.file_name, r.line_no) for r in lines.collect())
    assert got == [("up/x.csv", 0), ("up/x.csv", 1)]
    assert UploadBatch(lines).valid.count() == 1
    missing = read_upload_files(spark, str(tmp_path / "nothing"))
    assert missing.count() == 0


def test_a_file_is_read_once_not_for_every_line(spark):
    """Only the part of the plan below the explode may look at whole files."""
    files = spark.createDataFrame([("a", "Message,User\nm,u\n")], "path string, value string").repartition(1)
    lines = lines_of_files(files)
    assert [(r.line_no, r.line, r.n_fields, r.pos_message) for r in lines.collect()] == [(0, "Message,User", 2, 1), (1, "m,u", 2, 1)]
    per_line, explode, per_file = lines._jdf.queryExecution().optimizedPlan().toString().partition("Generate posexplode")
    assert explode and "split(" in per_file and "split(" not in per_line and "value#" not in per_line


def test_quarantine_summary_adds_up(spark):
    from anomalog.plans.upload_jobs import quarantine_bad_lines_job, quarantine_summary_job

    root = data_dir("sf0.001")
    lines = Counter((r.file_name, r.reason) for r in quarantine_bad_lines_job(spark, root).collect())
    rows = quarantine_summary_job(spark, root).collect()
    assert {(r.file_name, r.reason): r.bad_lines for r in rows} == lines
    for r in rows:
        arrival = re.search(r"-(\d{8}T\d{6})-", r.file_name)
        assert r.arrived_at == (datetime.datetime.strptime(arrival[1], "%Y%m%dT%H%M%S") if arrival else None)
