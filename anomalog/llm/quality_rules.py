"""Quality rules kept as a ledger of bits, so that policies can change without a new scan.

``measure`` reads every text once and counts. ``rule_ledger`` turns the counts
into one bit for each failed rule. A policy is a named set of rules, and
applying it or asking what each of its rules removes are bit operations on the
ledger. Everything here is built from column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anomalog.llm.words import SPACE_PATTERN, SPACES

SYMBOLS = "#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_small", "n_marks")

# Each rule's condition for failing, in terms of the measures. A rule's bit is
# its place in this list: append new rules and leave the old ones where they are.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 30 * n_words",
    "shouting": "n_capitals > n_small and n_capitals > 2 * n_words",
    "exclamations": "100 * n_marks > 50 * n_words",
    "repeated_lines": "n_dup_lines >= 10 and 20 * n_dup_lines > n_words",
    "word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 25 * n_words)",
}

BASE_RULES = ("too_few_words", "repeated_phrases")

# Published policies; a version keeps its meaning for good.
POLICIES = {
    "base": BASE_RULES,
    "v1": tuple(RULES),
}


def rule_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    places = list(RULES)
    return sum(1 << places.index(rule) for rule in set(rules))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside a three-word window that the text holds twice or more.

    Each window's hash carries its position in its lowest bits, as many as the
    text needs. After sorting, equal windows are neighbours, and their hashes
    are compared in full.
    """
    at = lambda array, i: F.get(F.col(array), i)
    windows = F.transform("_words", lambda w, i: F.xxhash64(w, at("_words", i + 1), at("_words", i + 2)))
    docs = docs.withColumn("_windows", F.slice(windows, 1, F.greatest(F.size("_words") - 2, F.lit(0))))
    docs = docs.withColumn("_places", (F.pow(F.lit(2.0), F.length(F.bin(F.size("_windows")))) - 1).cast("long"))
    packed = F.transform("_windows", lambda h, i: h.bitwiseAND(F.bitwise_not("_places")).bitwiseOR(i.cast("long")))
    docs = docs.withColumn("_sorted", F.sort_array(packed))
    hash_at = lambda i: at("_windows", at("_sorted", i).bitwiseAND(F.col("_places")).cast("int"))
    same = lambda i: F.coalesce(hash_at(i) == hash_at(i + 1), F.lit(False))
    twice = F.filter("_sorted", lambda _, i: same(i) | ((i > 0) & same(F.greatest(i - 1, F.lit(0)))))
    docs = docs.withColumn("_repeats", F.sort_array(F.transform(twice, lambda p: p.bitwiseAND(F.col("_places")).cast("int"))))
    # A window covers three words, or up to the next repeated window if that begins earlier.
    covered = F.transform("_repeats", lambda p, i: F.least(F.lit(3), F.coalesce(at("_repeats", i + 1) - p, F.lit(3))))
    return docs.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the measures of each text, all long; zero for a null text.

    n_words and word_chars count words and the characters in them, n_symbols
    the characters of ``#*$%&|<>``, n_dup_lines the lines with a word that
    equal an earlier line, n_repeat_words the words of repeated three-word
    windows, n_capitals and n_small A-Z and a-z, n_marks exclamation marks.
    Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("_text"))
    docs = docs.withColumn("_words", F.filter(F.split("_text", SPACE_PATTERN), lambda w: w != ""))
    docs = docs.withColumn("_lines", F.filter(F.split("_text", "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)) != ""))
    count = lambda pattern: F.length("_text") - F.length(F.regexp_replace("_text", pattern, ""))
    docs = docs.withColumns(
        {
            "n_words": F.size("_words"),
            "word_chars": F.length(F.translate("_text", SPACES, "")),
            "n_symbols": F.length("_text") - F.length(F.translate("_text", SYMBOLS, "")),
            "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
            "n_capitals": count("[A-Z]+"),
            "n_small": count("[a-z]+"),
            "n_marks": count("!+"),
        }
    )
    return _repeated_words(docs).select("doc_id", *(F.col(m).cast("long").alias(m) for m in MEASURES))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """The measures and failed_rules, one bit for each rule of RULES that the text fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << place)).otherwise(F.lit(0)).cast("long") for place, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs).withColumn("failed_rules", failed)


def fails(policy: str) -> Column:
    """Whether a ledger row fails any rule of a policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy removes: rule, n_failed, and n_only, which no other rule of it removes."""
    mask = rule_mask(POLICIES[policy])
    combined = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(rule_mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy])))
    held = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        combined.select("bits", "n", rules.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(held, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only"),
        )
    )
