"""Group the spelling variants of words: pairs of words that one edit apart.

Candidate pairs come from asymmetric chunks. The shorter word of a pair gives
its two halves as chunks, the other all pieces that stand within one place of
them: an edit spares one half, and moves it by at most one place. Common
endings are the halves of thousands of words, so a chunk is joined together
with that half of the remaining letters which the edit spares as well. A
bucket thus holds words that differ in a quarter of their letters at most, and
every candidate is verified by its edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anomalog.llm.storage import written
from anomalog.llm.words import ascii_lower

LETTERS = r"[A-Za-zÀ-ÿ]+"


def vocabulary(docs: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """word, n: every run of letters of the texts, A-Z lower-cased, and how often it occurs."""
    runs = docs.select(F.explode(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(LETTERS), F.lit(0))).alias("word"))
    counts = runs.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _chunk_keys(word: Column, added: int) -> Column:
    """What a word shares with one that is ``added`` letters shorter and one edit apart.

    The shorter word is cut into four quarters, two for each chunk. The edit
    falls into one of them; the letters before and after it are the key.
    """
    length = F.length(word) - added
    half = F.floor(length / 2).cast("int")
    cuts = [F.lit(0), F.floor(half / 2).cast("int"), half, half + F.floor((length - half) / 2).cast("int"), length]
    return F.array(*(
        F.xxhash64(F.lit(quarter), length, F.substring(word, F.lit(1), start), F.substring(word, end + 1 + added, length))
        for quarter, (start, end) in enumerate(zip(cuts, cuts[1:]))
    ))


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of words at edit distance one, both ways round: word, near, near_n."""
    keyed = lambda added: words.select(F.explode(_chunk_keys(F.col("word"), added)).alias("key"), "word", "n", F.lit(added).alias("added"))
    chunks = keyed(0).select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = keyed(0).unionAll(keyed(1)).join(chunks, "key")
    # Words of equal length meet twice; one of the meetings is enough.
    pairs = pairs.where(((F.col("added") == 1) | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
    # A doubled letter can be added in two quarters.
    pairs = pairs.select("word", "n", "near", "near_n").distinct()
    ends = [F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))]
    return pairs.select(F.explode(F.array(*ends)).alias("pair")).select("pair.*")


def _last_forms(forms: DataFrame) -> DataFrame:
    """word, root: where following ``form`` from each word ends.

    Each pass doubles the steps taken, and a form is a multiple as frequent as
    its word, so that a handful of passes reaches every end.
    """
    roots = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-roots")
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        passed = roots.join(further, "root", "left")
        roots = written(passed.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
    return roots.drop("moved")


def spelling_variants(docs: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every word of the texts with the more common word that it seems to vary.

    Returns word, n (occurrences), n_near (words at edit distance one), form
    (of those the most common one, the first in code-point order among equals,
    if at least ``ratio`` times as frequent, else null), form_n and root (the
    end of the chain of forms, or the word itself). Words have at least
    ``min_chars`` letters and ``min_count`` occurrences; ``ratio`` must exceed
    1. Null and empty texts hold no words, repeated rows count each time, and
    columns other than text are ignored.
    """
    words = written(vocabulary(docs, min_chars, min_count), "spelling-words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    common = -F.col("best.rank") >= ratio * F.col("n")
    found = written(
        words.join(near, "word", "left").select(
            "word", "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(common, F.col("best.near")).alias("form"),
            F.when(common, -F.col("best.rank")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _last_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
