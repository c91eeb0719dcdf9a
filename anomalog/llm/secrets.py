"""Find secrets in texts: known forms, and strings too random to be words.

Known forms are patterns. Any other long string is scored by the Shannon
entropy of a window that slides over it; entering and leaving characters
change the window's counts one at a time. Each character class has its own
threshold, and an allow-list suppresses what is random by design. Everything
here is built from column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans that start together are listed: pattern,
# group that must be long enough, and its least length.
KNOWN_FORMS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}

# Strings that may be secrets, the window and the least entropy in bits a
# character, for each class: the characters it is made of decide the class.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
CLASSES = {
    "hex": (r"^[0-9a-fA-F]+$", 2.9),
    "mixed": (r"^(?=.*[0-9])(?=.*[A-Za-z]).*$", 3.6),
}

# Random by design: numbers, UUIDs, slashed paths of words, rows of one sign.
ALLOWED = (
    r"^[0-9_=+/-]+$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^/?([A-Za-z]++[/_-])++[A-Za-z]*+[0-9]{0,4}$",
)


def _located(docs: DataFrame, name: str, pattern: str, group: int) -> DataFrame:
    """Add ``name``: start, end and checked text of each match, in code points.

    Splitting at the matches gives the gaps between them; gaps and matches
    add up to positions.
    """
    docs = docs.withColumn("_gaps", F.split("_text", pattern, -1))
    all_of = lambda g: F.regexp_extract_all("_text", F.lit(pattern), F.lit(g))
    found = F.size("_gaps") > 1
    docs = docs.withColumn("_found", F.when(found, F.arrays_zip(all_of(0).alias("whole"), all_of(group).alias("part"))))
    empty = F.array().cast("array<struct<start:int,end:int,part:string>>")

    def add(spans: Column, i: Column) -> Column:
        start = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0)) + F.length(F.get("_gaps", i))
        match = F.get("_found", i)
        span = F.struct(start.alias("start"), (start + F.length(match["whole"])).alias("end"), match["part"].alias("part"))
        return F.concat(spans, F.array(span))

    spans = F.aggregate(F.sequence(F.lit(0), F.size("_gaps") - 2), empty, add)
    return docs.withColumn(name, F.when(found, spans).otherwise(empty)).drop("_gaps", "_found")


def peak_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any window of ``text``."""
    weight = lambda n: F.when(n > 0, n * F.log2(F.greatest(n, F.lit(1)))).otherwise(F.lit(0.0))
    times = lambda part, char: F.length(part) - F.length(F.replace(part, char, F.lit("")))

    def slide(state: Column, entering: Column) -> Column:
        # Carrying the window along makes a step cost the same anywhere in the text.
        before = state["window"]
        full = F.length(before) == window
        leaving = F.left(before, F.lit(1))
        n_out = F.when(full, times(before, leaving)).otherwise(0)
        n_in = times(before, entering) - F.when(full & (leaving == entering), 1).otherwise(0)
        total = state["total"] - weight(n_out) + weight(n_out - 1) - weight(n_in) + weight(n_in + 1)
        after = F.concat(F.when(full, F.substring(before, 2, window)).otherwise(before), entering)
        return F.struct(
            after.alias("window"),
            total.alias("total"),
            F.when(F.length(before) >= window - 1, F.least(state["least"], total)).otherwise(state["least"]).alias("least"),
        )

    start = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("total"), F.lit(float(window * 64)).alias("least"))
    least = F.aggregate(F.split(text, ""), start, slide)["least"]
    return F.lit(math.log2(window)) - least / window


def looks_random(text: Column) -> Column:
    """Whether a candidate string exceeds its class's entropy and is not on the allow-list."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | text.rlike(pattern)
    threshold = F.lit(None).cast("double")
    for pattern, least in reversed(CLASSES.values()):
        threshold = F.when(text.rlike(pattern), F.lit(least)).otherwise(threshold)
    return F.when(allowed | threshold.isNull(), F.lit(False)).otherwise(peak_entropy(text) >= threshold)


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and spans: an array of (start, kind, end) in code points, end exclusive.

    Spans are sorted by start. Kinds are those of KNOWN_FORMS, and ``random``
    for high-entropy strings that overlap no known form. Texts without secrets,
    empty and null texts have an empty array. Other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    for kind, (pattern, group, _) in KNOWN_FORMS.items():
        docs = _located(docs, f"_{kind}", pattern if kind != "hex" else r"[0-9a-f]{32,}", group)
    docs = _located(docs, "_random", CANDIDATE, 0)
    kinds = [*KNOWN_FORMS, "random"]

    def ranked(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kinds.index(kind)).alias("rank"), s["end"].alias("end")))

    def long_enough(kind: str) -> Column:
        return F.filter(f"_{kind}", lambda s: F.length(s["part"]) >= KNOWN_FORMS[kind][2])

    known = [ranked(kind, long_enough(kind)) for kind in KNOWN_FORMS]
    docs = docs.withColumn("_known", F.concat(*known))
    apart = lambda s: ~F.exists("_known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    found = ranked("random", F.filter("_random", lambda s: apart(s) & looks_random(s["part"])))
    docs = docs.withColumn("_all", F.array_sort(F.concat("_known", found)))
    names = F.array(*map(F.lit, kinds))
    spans = F.transform("_all", lambda s: F.struct(s["start"].alias("start"), F.get(names, s["rank"]).alias("kind"), s["end"].alias("end")))
    return docs.select("doc_id", spans.alias("spans"))


def masked_secrets(text: Column, spans: Column) -> Column:
    """The text with every span of ``find_secrets`` replaced by its kind in brackets."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        fresh = span["start"] >= state["at"]
        done = F.concat(state["done"], gap, F.when(fresh, F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise(F.lit("")))
        return F.struct(done.alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    rest = lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.aggregate(spans, start, step, rest)
