"""Uploaded log CSV files, read as lines and parsed with Spark expressions.

Uploads arrive as headered CSV files in a drop folder. They are handled in
the shape ``(file_name, line_no, line)``: a line table, or the lines of real
files read by ``read_upload_files``. Parsing is done with built-in column
expressions so it runs in the JVM and scales with the number of lines:

* one trailing carriage return is dropped from every line, and a byte-order
  mark from the header;
* fields split at commas outside double quotes; a quoted field may hold
  commas and ``""`` stands for one quote; an unquoted empty field is null and
  a quoted empty field is empty text; nothing is trimmed;
* columns bind by header name, so files with or without the unnamed index
  column, or with columns in another order, load alike;
* a data line that cannot be read is set aside with the first failing
  check: ``unclosed_quote``, ``field_count``, ``bad_timestamp``,
  ``bad_request_id``. Blank lines are skipped.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalog.sources.logs import CSV_HEADER, CSV_HEADER_TO_COLUMN, LOG_COLUMNS

BYTE_ORDER_MARK = "\ufeff"
# Timestamp forms accepted in uploads: seconds with 0-6 fraction digits, or minutes.
TIMESTAMP_SECONDS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"
TIMESTAMP_MINUTES_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"
REQUEST_ID_PATTERN = r"^[+-]?[0-9]+$"
REASONS = ["unclosed_quote", "field_count", "bad_timestamp", "bad_request_id"]

# Private separators used while splitting; input characters that collide
# with them are escaped first and restored afterwards.
_SEP = "\u0000"
_ESC = "\u0001"


def clean_line(line, line_no) -> F.Column:
    """The line without one trailing carriage return (and the header's byte-order mark)."""
    no_cr = F.regexp_replace(line, "\r\\z", "")
    return F.when(line_no == 0, F.regexp_replace(no_cr, "^" + BYTE_ORDER_MARK, "")).otherwise(no_cr)


def header_report(lines: DataFrame) -> DataFrame:
    """Per file: index column, byte-order mark, CRLF, column order and data lines."""
    header = lines.where(F.col("line_no") == 0).select(
        "file_name",
        F.col("line").startswith(BYTE_ORDER_MARK).alias("has_bom"),
        F.col("line").endswith("\r").alias("crlf"),
        clean_line(F.col("line"), F.col("line_no")).alias("h"),
    )
    names = F.split(F.col("h"), ",", -1)
    has_index = F.col("h").startswith(",")
    after_index = F.when(has_index, F.slice(names, 2, F.size(names))).otherwise(names)
    order_ok = after_index == F.array(*[F.lit(n) for n in CSV_HEADER])
    header = header.select("file_name", has_index.alias("has_index"), "has_bom", "crlf", order_ok.alias("order_ok"))
    data = (
        lines.where(F.col("line_no") > 0)
        .where(clean_line(F.col("line"), F.col("line_no")) != "")
        .groupBy("file_name")
        .agg(F.count("*").alias("data_lines"))
    )
    files = lines.select("file_name").distinct()
    return (
        files.join(header, "file_name", "left")
        .join(data, "file_name", "left")
        .select(
            "file_name",
            F.coalesce("has_index", F.lit(False)).alias("has_index"),
            F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
            F.coalesce("crlf", F.lit(False)).alias("crlf"),
            F.coalesce("order_ok", F.lit(False)).alias("order_ok"),
            F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        )
    )


def layout_columns(header_line: F.Column) -> list[F.Column]:
    """``n_fields`` and ``pos_<column>`` (1-based, 0 when absent) from a raw header line."""
    names = F.split(clean_line(header_line, F.lit(0)), ",", -1)
    return [F.size(names).alias("n_fields")] + [
        F.array_position(names, name).cast("int").alias(f"pos_{col}")
        for name, col in CSV_HEADER_TO_COLUMN.items()
    ]


LAYOUT_COLUMNS = ["n_fields"] + [f"pos_{c}" for c in CSV_HEADER_TO_COLUMN.values()]


def file_layouts(lines: DataFrame) -> DataFrame:
    """Per file: the header's field count and the position of each log column."""
    header = lines.where(F.col("line_no") == 0)
    return header.select("file_name", *layout_columns(F.col("line")))


def _split_fields(text: F.Column) -> tuple[F.Column, F.Column]:
    """(quote characters are unbalanced, raw fields with their quotes)."""
    unclosed = (F.size(F.split(text, '"', -1)) % 2) == 0
    escaped = F.replace(F.replace(text, F.lit(_ESC), F.lit(_ESC + "\u0002")), F.lit(_SEP), F.lit(_ESC + "\u0003"))
    protected = F.array_join(
        F.transform(
            F.split(escaped, '"', -1),
            lambda seg, i: F.when(i % 2 == 0, F.replace(seg, F.lit(","), F.lit(_SEP))).otherwise(seg),
        ),
        '"',
    )
    return unclosed, F.split(protected, "\\x00", -1)


def _field_values(raw_fields: F.Column) -> F.Column:
    """Unquote raw fields: ``""`` inside quotes is one quote; bare empty is null."""
    restored = F.transform(
        raw_fields, lambda raw: F.replace(F.replace(raw, F.lit(_ESC + "\u0003"), F.lit(_SEP)), F.lit(_ESC + "\u0002"), F.lit(_ESC))
    )

    def unquoted(f: F.Column) -> F.Column:
        quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        inner = F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        return F.when(f == "", F.lit(None).cast("string")).when(quoted, inner).otherwise(f)

    return F.transform(restored, unquoted)


def parse_timestamp_utc(ts: F.Column) -> F.Column:
    """A validated upload timestamp read as UTC; null when it is not one."""
    seconds = F.try_to_timestamp(F.concat(ts, F.lit("+00:00")), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    minutes = F.try_to_timestamp(F.concat(ts, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mmXXX"))
    return (
        F.when(ts.rlike(TIMESTAMP_SECONDS_PATTERN), seconds)
        .when(ts.rlike(TIMESTAMP_MINUTES_PATTERN), minutes)
    )


def _computed_once(df: DataFrame, **columns: F.Column) -> DataFrame:
    """``df`` with further columns, each evaluated once per row.

    The optimiser copies a plain projection into every later expression and
    filter that uses it; it does not do so across ``inline``.
    """
    return df.select("*", F.inline(F.array(F.struct(*(value.alias(name) for name, value in columns.items())))))


def parse_upload_lines(lines: DataFrame, layouts: DataFrame | None = None,
                       broadcast_layouts: bool = False) -> DataFrame:
    """Every non-blank data line, parsed: ``file_name, line_no, line``, the eight
    log columns and ``reason`` (null for a valid row).

    ``layouts`` defaults to ``file_layouts(lines)``; it is one small row per
    file, broadcast when the caller has measured it (``broadcast_layouts``).
    """
    carried = [c for c in LAYOUT_COLUMNS if c in lines.columns]
    data = lines.where(F.col("line_no") > 0).select(
        "file_name", "line_no", "line", *carried, clean_line(F.col("line"), F.col("line_no")).alias("text")
    ).where(F.col("text") != "")
    if len(carried) == len(LAYOUT_COLUMNS):
        joined = data  # each line already carries its file's layout
    else:
        if layouts is None:
            layouts = file_layouts(lines)
        right = F.broadcast(layouts) if broadcast_layouts else layouts
        joined = data.join(right, "file_name", "inner")
    unclosed, raw_fields = _split_fields(F.col("text"))
    # All fields are unquoted by one expression. Written out for each column it
    # makes a method so long that the JVM only interprets it.
    split = _computed_once(joined, unclosed=unclosed, fields=_field_values(raw_fields))
    values = {
        f"raw_{col}": F.when(F.col(f"pos_{col}") > 0, F.try_element_at("fields", F.col(f"pos_{col}")))
        for col in CSV_HEADER_TO_COLUMN.values()
    }
    parsed = _computed_once(split, count_ok=F.size("fields") == F.col("n_fields"), **values)
    ts = parse_timestamp_utc(F.col("raw_event_time"))
    rid = F.col("raw_request_id")
    rid_int = F.when(rid.rlike(REQUEST_ID_PATTERN), rid.try_cast("int"))
    rid_ok = rid.isNull() | (rid == "") | rid_int.isNotNull()
    staged = parsed.withColumns({"event_time": ts, "request_id": rid_int, "rid_ok": rid_ok})
    reason = (
        F.when(F.col("unclosed"), F.lit(REASONS[0]))
        .when(~F.col("count_ok"), F.lit(REASONS[1]))
        .when(F.col("event_time").isNull(), F.lit(REASONS[2]))
        .when(~F.col("rid_ok"), F.lit(REASONS[3]))
    )
    out = [F.col(f"raw_{c}").alias(c) if c not in ("event_time", "request_id") else F.col(c) for c in LOG_COLUMNS]
    return staged.select("file_name", "line_no", "line", *out, reason.alias("reason"))


def valid_upload_rows(parsed: DataFrame) -> DataFrame:
    """Rows that loaded: ``file_name, line_no`` and the eight log columns."""
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *LOG_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Lines that did not load, as stored, with the first failing check."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def layouts_fit_broadcast(lines: DataFrame, max_bytes: int = 64 * 1024 * 1024) -> bool:
    """Whether the per-file layout table is small enough to ship to every task.

    One layout row holds the file name and nine integers; the bound is
    measured over the header lines' file names.
    """
    total = (
        lines.where(F.col("line_no") == 0)
        .select(F.sum(F.octet_length("file_name") + F.lit(64)).alias("b"))
        .collect()[0].b
        or 0
    )
    return total <= max_bytes


def read_upload_files(spark: SparkSession, folder: str, name_relative_to: str | None = None) -> DataFrame:
    """Lines of the CSV files under ``folder``: ``file_name, line_no, line``.

    Each file is read whole and split at newlines, which gives every line its
    number; ``file_name`` is the file's path, relative to ``name_relative_to``
    when given. A missing folder gives no rows.
    """
    try:
        files = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    except Exception as exc:  # the reader raises at analysis time for a missing path
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], "file_name string, line_no int, line string")
        raise
    return lines_of_files(files.select(F.col("_metadata.file_path").alias("path"), "value"), name_relative_to)


def lines_of_files(files: DataFrame, name_relative_to: str | None = None) -> DataFrame:
    """Split ``(path, value)`` whole-file rows into numbered lines.

    A final newline ends the last line rather than starting an empty one.
    """
    name = F.col("path")
    if name_relative_to is not None:
        base = re.sub(r"^[a-zA-Z]+:", "", name_relative_to).strip("/")
        name = F.regexp_replace(name, "^.*?" + re.escape(base) + "/", "")
    # The layout is found before the lines are: next to the explode, or in a
    # plain projection before it, it would be found again for every line.
    layout = dict(zip(LAYOUT_COLUMNS, layout_columns(F.substring_index("value", "\n", 1))))
    texts = _computed_once(files.select(name.alias("file_name"), "value"), **layout)
    texts = texts.withColumn("lines", F.split(F.regexp_replace("value", "\n\\z", ""), "\n", -1))
    return texts.select("file_name", *LAYOUT_COLUMNS, F.posexplode("lines").alias("line_no", "line"))
