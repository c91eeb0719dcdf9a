"""Drop lines that many documents repeat, with levelled sorted runs of line hashes.

A run is a Parquet table sorted by line key: for each key the number of
documents that hold it and the largest such doc_id. Each batch of documents
adds a run to the first level. When a level holds ``fanout`` runs they are
merged into one run of the next level, so a key is rewritten a logarithmic
number of times and a lookup reads few runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anomalog.llm.storage import prepare_workers, written
from anomalog.llm.words import SPACES, ascii_lower

# Batches a whole table is taken in, and runs of a level that are merged.
BATCHES = 4
FANOUT = 4


def line_key(line: Column) -> Column:
    """What makes two lines equal: trimmed of ASCII white space, A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


def keyed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """doc_id, position and key hashes of each line whose key has ``min_chars`` characters.

    The hashes hold 96 bits, so that two of a trillion keys hardly ever meet.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    keys = lines.select("doc_id", "position", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_chars)
    return keys.select("doc_id", "position", F.xxhash64("key").alias("key_a"), F.hash("key").alias("key_b"))


class LineRuns:
    """The levelled runs."""

    def __init__(self, fanout: int = FANOUT) -> None:
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add the lines of new documents (rows of ``keyed_lines``) as a run."""
        once = lines.select("key_a", "key_b", "doc_id").distinct()
        self._put(0, once.groupBy("key_a", "key_b").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")))

    def _put(self, level: int, entries: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(written(entries.sortWithinPartitions("key_a", "key_b"), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            merged, self.levels[level] = self._merged(self.levels[level]), []
            self._put(level + 1, merged)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        if len(runs) == 1:
            return runs[0]
        return (
            reduce(DataFrame.unionAll, runs)
            .groupBy("key_a", "key_b")
            .agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
        )

    def repeated(self, lines: DataFrame, min_docs: int) -> DataFrame:
        """The lines to drop: a later document holds the key, and ``min_docs`` documents do in all."""
        runs = [run for level in self.levels for run in level]
        frequent = self._merged(runs).where(F.col("n_docs") >= min_docs)
        return lines.join(frequent, ["key_a", "key_b"]).where(F.col("doc_id") < F.col("last_doc"))


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = BATCHES
) -> DataFrame:
    """Documents without lines that at least ``min_docs`` documents hold.

    The largest doc_id that holds such a line keeps it, every time it stands
    there; lines whose key is shorter than ``min_chars`` always stay. Returns
    all columns of ``docs`` with the new text, and n_lines and n_dropped (which
    replace columns of those names). A null or empty text is one empty line
    and gives an empty text. Rows that share a doc_id count as one document;
    rows without doc_id are left as they are.
    """
    prepare_workers(docs.sparkSession)
    known = docs.where(F.col("doc_id").isNotNull())
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")
    lines = written(keyed_lines(known, min_chars).withColumn("batch", batch), "lines", partition_by="batch")
    runs = LineRuns()
    for b in range(batches):
        runs.add(lines.where(F.col("batch") == b))
    dropped = (
        runs.repeated(lines, min_docs)
        .groupBy(F.col("doc_id").alias("_dropped_from"))
        .agg(F.collect_set("position").alias("_dropped"))
    )

    @F.udf(T.StringType(), useArrow=True)
    def without(text: str, positions: list) -> str:
        gone = set(positions)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    text = F.coalesce("text", F.lit(""))
    joined = docs.join(dropped, F.col("doc_id") == F.col("_dropped_from"), "left")
    new = {
        "text": F.when(F.col("_dropped").isNull(), text).otherwise(without(text, F.coalesce("_dropped", F.array().cast("array<int>")))),
        "n_lines": F.size(F.split(text, "\n", -1)).cast("long"),
        "n_dropped": F.greatest(F.size("_dropped"), F.lit(0)).cast("long"),
    }
    return joined.withColumns(new).drop("_dropped_from", "_dropped")
