"""Near-duplicate documents: SetSketch signatures, banded lookup, exact verification.

A document is the set of its five-word shingles. Each register of its sketch
holds the minimum of the exponentially distributed values of all shingles, on
a logarithmic scale: sketches of parts merge by taking minima per register, and
two registers agree with a probability close to the sets' similarity. Documents
that agree on a whole band of registers are candidates.

Candidates are not compared all with all. Equal sets are one class from the
start. Every member of a band's bucket is compared with the bucket's hub, and
members that this does not bring together are then compared across groups, if
their sketches leave the wanted similarity likely. Links are confirmed on the
full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anomalog.llm.storage import prepare_workers, written
from anomalog.llm.words import hashed_texts, mixed, shingles

# Registers are the same with probability 0.75 at the least wanted similarity,
# so a pair misses all bands once in over 100,000 times.
BANDS, BAND_REGISTERS = 60, 6
REGISTERS = BANDS * BAND_REGISTERS

# Registers hold the logarithm of the minimum to this base.
BASE = 1.001

# Similarity from which documents are linked, in percent.
SIMILAR_PERCENT = 75

_SEEDS = mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_BAND_SEEDS = mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_BIT_WORDS = REGISTERS // 60


def sketch(members: np.ndarray) -> np.ndarray:
    """The registers of a set of 64-bit hashes.

    A shingle's value in register i is exponential: the negative logarithm of
    a uniform hash. The least value comes from the largest hash, so only that
    one needs a logarithm.
    """
    largest = np.empty(REGISTERS, dtype=np.uint64)
    for first in range(0, REGISTERS, BAND_REGISTERS):
        seeds = _SEEDS[first : first + BAND_REGISTERS, None]
        values = members * seeds
        values ^= values >> np.uint64(32)
        values *= seeds
        largest[first : first + BAND_REGISTERS] = values.max(axis=1)
    uniform = (largest.astype(np.float64) + 0.5) / 2.0**64
    return np.floor(np.log(-np.log(np.minimum(uniform, 1 - 2.0**-53))) / math.log(BASE)).astype(np.int64)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One hash for each band of registers."""
    parts = (registers.astype(np.uint64) * _BAND_SEEDS).reshape(BANDS, BAND_REGISTERS)
    return mixed(parts.sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def register_bits(registers: np.ndarray) -> np.ndarray:
    """One bit of each register's hash, 60 to a word: unequal registers differ in half of the bits."""
    bits = (mixed(registers.astype(np.uint64)) >> np.uint64(63)).reshape(_BIT_WORDS, 60)
    return (bits << np.arange(60, dtype=np.uint64)).sum(axis=1).view(np.int64)


def most_different_bits(similar: float = SIMILAR_PERCENT / 100, deviations: float = 5.0) -> int:
    """Differing bits beyond which the likelihood of ``similar`` is negligible."""
    chance = (1 - similar) / 2
    return math.ceil(REGISTERS * chance + deviations * math.sqrt(REGISTERS * chance * (1 - chance)))


def _per_text(docs: DataFrame, make, columns: dict[str, tuple[str, pa.DataType]]) -> DataFrame:
    """doc_id and what ``make`` returns for each text's sorted set of shingle hashes."""
    prepare_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                rows = [make(np.unique(shingles(words))) for words in hashed_texts(part["text"])]
                arrays = [pa.array(list(c), t) for c, (_, t) in zip(zip(*rows), columns.values())]
                yield pa.record_batch([part["doc_id"], *arrays], ["doc_id", *columns])

    kinds = ", ".join(f"{name} {kind}" for name, (kind, _) in columns.items())
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {kinds}")


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a key that equal sets share, band keys and register bits of every text."""

    def make(members: np.ndarray) -> tuple:
        if not len(members):
            return 0, None, None, None
        registers = sketch(members)
        key = np.array([members.sum(), mixed(members).sum()]).tobytes()
        return len(members), key, band_keys(registers), register_bits(registers)

    longs = pa.list_(pa.int64())
    columns = {"n_shingles": ("long", pa.int64()), "set_key": ("binary", pa.binary()), "bands": ("array<long>", longs), "bits": ("array<long>", longs)}
    return _per_text(docs, make, columns)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id and members, the full set of shingle hashes of every text."""
    return _per_text(docs, lambda members: (members.view(np.int64),), {"members": ("array<long>", pa.list_(pa.int64()))})


def _similar(a: Column, b: Column) -> Column:
    """Whether two full shingle sets are similar enough."""
    both = F.size(F.array_intersect(a, b))
    return 100 * both >= SIMILAR_PERCENT * (F.size(a) + F.size(b) - both)


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of pairs (a, b), those whose full shingle sets are similar enough."""
    left, right = (sets.select(F.col("doc_id").alias(side), F.col("members").alias(f"_{side}")) for side in ("a", "b"))
    confirmed = (pairs["b"] == right["b"]) & _similar(F.col("_a"), F.col("_b"))
    return pairs.join(left, "a").join(right, confirmed).select("a", pairs["b"])


def links_between_groups(members: DataFrame, grouped: DataFrame, sketched: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between documents of different components that share a bucket.

    Only buckets that hold several components are searched, and of buckets
    with the same members only one. Members of a bucket's largest component
    are compared with the other members, never with each other, so a crowd of
    copies costs one comparison for each stray document. The join returns
    confirmed links alone, however many members a bucket has.
    """
    met = members.select("doc_id").distinct()
    facts = sketched.join(met, "doc_id", "left_semi").join(grouped, "doc_id", "left")
    facts = facts.select("doc_id", F.coalesce("component", "doc_id").alias("component"), "n_shingles", "bits")
    placed = members.select("band", "doc_id").join(facts, "doc_id")
    parts = placed.groupBy("band", "component").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("sum"), F.bit_xor(F.hash("doc_id")).alias("xor")
    )
    buckets = parts.groupBy("band").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("components"),
        F.sum("n").alias("n"), F.sum("sum").alias("sum"), F.bit_xor("xor").alias("xor"),
    )
    searched = buckets.where("components > 1").groupBy("n", "sum", "xor").agg(F.min(F.struct("band", "largest")).alias("first")).select("first.*")
    placed = written(placed.join(searched, "band").withColumn("in_largest", F.expr("component = largest")).drop("largest"), "split-buckets")
    # Two documents may share many buckets; the first one compares them.
    own = placed.groupBy("doc_id").agg(F.array_sort(F.collect_set("band")).alias("buckets"))
    placed = placed.join(own, "doc_id").join(sets, "doc_id")
    names = ("doc_id", "component", "in_largest", "n_shingles", "bits", "buckets", "members")
    a, b = (placed.select("band", *(F.col(name).alias(f"{side}_{name}") for name in names)) for side in "ab")
    found = (
        (a["band"] == b["band"])
        & (F.col("a_component") != F.col("b_component"))
        & (F.col("b_in_largest") | (F.col("a_component") < F.col("b_component")))
        & (100 * F.least("a_n_shingles", "b_n_shingles") >= SIMILAR_PERCENT * F.greatest("a_n_shingles", "b_n_shingles"))
        & (_different_bits(F.col("a_bits"), F.col("b_bits")) <= most_different_bits())
        & (F.get(F.array_intersect("a_buckets", "b_buckets"), F.lit(0)) == a["band"])
        & _similar(F.col("a_members"), F.col("b_members"))
    )
    return a.where("not a_in_largest").join(b, found).select(F.col("a_doc_id").alias("a"), F.col("b_doc_id").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """doc_id and component, the smallest doc_id reachable, of every document in ``links`` (a, b).

    Each round gives every document the smallest label among its neighbours
    and then that label's own label, so long chains shrink quickly.
    """
    edges = written(links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = written(edges.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("m")).select("doc_id", F.least("doc_id", "m").alias("component")), "labels")
    while True:
        of = labels.select(F.col("doc_id").alias("b"), F.col("component").alias("near"))
        near = edges.join(of, "b").groupBy(F.col("a").alias("doc_id")).agg(F.min("near").alias("near"))
        hooked = labels.join(near, "doc_id").select("doc_id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("doc_id").alias("component"), F.col("component").alias("further"))
        after = written(hooked.join(jump, "component").select("doc_id", "old", F.least("component", "further").alias("component")), "labels")
        if not after.where("component < old").limit(1).count():
            return labels
        labels = after.select("doc_id", "component")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    The component is the smallest doc_id that links reach. Texts of fewer than
    five words count as one shingle; null texts and texts without words have no
    shingles and link with nothing. Repeated rows give repeated rows; a row
    without doc_id gets no component. Other columns are ignored.
    """
    sketched = written(sketches(docs), "sketches")
    known = sketched.where("doc_id is not null and n_shingles > 0")
    classes = known.groupBy("set_key").agg(F.min("doc_id").alias("class"))
    classes = written(known.select("doc_id", "set_key").join(classes, "set_key").select("doc_id", "class").distinct(), "classes")
    firsts = known.join(classes.where("doc_id = class").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = written(banded.join(hubs, "band"), "bucket-members")
    met = members.select("doc_id").distinct()
    sets = written(shingle_sets(docs.join(met, "doc_id", "left_semi").dropDuplicates(["doc_id"])), "shingle-sets")
    stars = members.where("doc_id > hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = written(similar_pairs(stars, sets), "hub-links")
    grouped = components(links)

    grouped = components(links.unionAll(links_between_groups(members, grouped, firsts, sets)))

    of_class = classes.join(grouped.select(F.col("doc_id").alias("class"), "component"), "class", "left")
    of_class = of_class.select("doc_id", F.coalesce("component", "class").alias("component"))
    return sketched.select("doc_id", "n_shingles").join(of_class, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def _different_bits(a: Column, b: Column) -> Column:
    total = F.lit(0)
    for i in range(_BIT_WORDS):
        total = total + F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i))))
    return total


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents with the smallest doc_id of their component, with all their columns."""
    later = near_duplicates(docs).where("component_id < doc_id").select(F.col("doc_id").alias("_later_id")).distinct()
    return docs.join(later, F.col("doc_id") == F.col("_later_id"), "left_anti")
