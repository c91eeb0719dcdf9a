"""Log tables: the historical log rows and the CSV files they come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from anomalog.sources.scratch import stored
from anomalog.sources.tables import LOG_TABLE, read_table

# The eight columns a log line carries, in the order of the CSV header.
LOG_COLUMNS = [
    "event_time",
    "log_level",
    "service",
    "message",
    "request_id",
    "user_name",
    "client_ip",
    "time_taken",
]

# CSV header names and the column each one loads into.
CSV_HEADER_TO_COLUMN = {
    "Timestamp": "event_time",
    "LogLevel": "log_level",
    "Service": "service",
    "Message": "message",
    "RequestID": "request_id",
    "User": "user_name",
    "ClientIP": "client_ip",
    "TimeTaken": "time_taken",
}
CSV_HEADER = list(CSV_HEADER_TO_COLUMN)

LOG_FIELDS = StructType(
    [
        StructField("event_time", TimestampType()),
        StructField("log_level", StringType()),
        StructField("service", StringType()),
        StructField("message", StringType()),
        StructField("request_id", IntegerType()),
        StructField("user_name", StringType()),
        StructField("client_ip", StringType()),
        StructField("time_taken", StringType()),
    ]
)


def read_log_records(spark: SparkSession, root: str) -> DataFrame:
    """The historical log table."""
    return read_table(spark, root, LOG_TABLE)


def distinct_log_records(logs: DataFrame, key: str = "log_id") -> DataFrame:
    """One row per ``key``.

    Rows that share the key are copies of one shipped row (a file sent twice),
    so any of them stands for the group. Project the needed columns first:
    the shuffle then carries only those.
    """
    return logs.dropDuplicates([key])


CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
BYTE_ORDER_MARK = "\ufeff"

INFERRED_TYPES = ["int", "bigint", "double", "timestamp"]
# What a double may look like. Casting other text costs an exception for every value.
DOUBLE_PATTERN = (
    r"(?i)^[\x00-\x20]*[+-]?(inf(inity)?|nan|([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?[df]?|0x[0-9a-f.]+p[+-]?[0-9]+[df]?)[\x00-\x20]*$"
)


def _first_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """source_file and line, the first line with text of every file."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"), F.replace("value", F.lit(BYTE_ORDER_MARK), F.lit("")).alias("line"),
    )
    return lines.where("start = 0 and trim(line) != ''").groupBy("source_file").agg(F.min_by("line", "place").alias("line"))


def read_log_csv(spark: SparkSession, path: str | list[str], infer_types: bool = False) -> DataFrame:
    """Read headered log CSV files (a file, a folder, or a list) as one table.

    A file's first line is its header, however many columns it names. Every
    file's values are bound by its own header, so files with and without
    the unnamed index column, or with columns in another order, can share a
    folder. A column that a file lacks is null, and lines that repeat the
    header are no rows. Columns get the log table's
    types, with null for a value that doesn't fit; with ``infer_types`` each
    gets the narrowest type that holds all its values. ``source_file`` is the
    file that a row came from.
    """
    first_lines = stored(_first_lines(spark, path), "first-lines")
    most_fields = first_lines.agg(F.max(F.size(F.split("line", ",")))).first()[0] or 1
    names = [f"f{i}" for i in range(most_fields)]
    schema = ", ".join(f"{name} string" for name in names)
    header = F.from_csv("line", schema, CSV_OPTIONS)
    headers = first_lines.select("source_file", header.alias("h")).select("source_file", F.array(*(f"h.{name}" for name in names)).alias("names"))
    rows = (
        spark.read.schema(schema).options(header="false", **CSV_OPTIONS).csv(path)
        .select(F.col("_metadata.file_path").alias("source_file"), F.array(*names).alias("fields"))
    )
    without_mark = F.transform("fields", lambda field: F.replace(field, F.lit(BYTE_ORDER_MARK), F.lit("")))
    data = rows.join(headers, "source_file").where(~without_mark.eqNullSafe(F.col("names")))
    values = data.select(
        *(F.get("fields", (F.array_position("names", name) - 1).cast("int")).alias(column) for name, column in CSV_HEADER_TO_COLUMN.items()),
        "source_file",
    )
    if infer_types:
        values = stored(values, "csv-values")  # the types and the rows come from one pass over the files
    types = inferred_types(values, LOG_COLUMNS) if infer_types else {f.name: f.dataType for f in LOG_FIELDS}
    return values.withColumns({name: F.col(name).try_cast(kind) for name, kind in types.items()})


def inferred_types(values: DataFrame, columns: list[str]) -> dict[str, str]:
    """The first of ``INFERRED_TYPES`` that every value of a text column fits, else ``string``."""
    def fits(kind: str) -> Column:
        read = F.col("value").try_cast(kind).isNotNull()
        return F.when(F.col("value").rlike(DOUBLE_PATTERN), read).otherwise(False) if kind == "double" else read

    # One value a row keeps the compiled code short, however many columns there are.
    each = values.select(F.posexplode(F.array(*columns)).alias("place", "value")).where("value is not null")
    found = each.groupBy("place").agg(*(F.count_if(~fits(kind)).alias(kind) for kind in INFERRED_TYPES)).collect()
    misfits = {columns[row.place]: row for row in found}
    return {
        name: next((kind for kind in INFERRED_TYPES if name in misfits and not misfits[name][kind]), "string")
        for name in columns
    }
