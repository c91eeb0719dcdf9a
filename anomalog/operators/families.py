"""Families of nearly equal texts: texts that share most of their tokens, directly or through others.

Two texts are linked when the tokens they share are at least three fifths of
those found in either. Such a pair has a token in common among the rarest two
fifths of each text's tokens, so only texts that meet there are compared. Texts
that meet are first compared with one of them; what this brings together is
not compared again, so many variants of one message cost one comparison each.
Long texts such as stack traces meet often without being alike. A sketch of
each token set rules such pairs out, so that few pairs need their tokens.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anomalog.operators.encoders import hashed_tokens
from anomalog.sources.scratch import stored

# A pair is linked from SHARED / OF of its tokens in common.
SHARED, OF = 3, 5
# Numbers of 64 bits in the sketch of a token set.
SKETCH_WORDS = 16


def token_sets(texts: DataFrame) -> DataFrame:
    """text, tokens (distinct, sorted) and id, which texts with the same tokens share.

    The id is null for a text without tokens. Tokens hold no space, so equal
    ids mean equal tokens.
    """
    sets = texts.select("text", F.array_sort(F.array_distinct(hashed_tokens(F.col("text"), None))).alias("tokens"))
    return sets.withColumn("id", F.when(F.size("tokens") > 0, F.md5(F.array_join("tokens", " ").cast("binary"))))


def rarest_tokens(sets: DataFrame) -> DataFrame:
    """id, n (size of the set), sketch and token, for as many of a set's rarest tokens as a linked set cannot all lack.

    Every token flips one bit of its set's sketch.
    """
    each = sets.select("id", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    counts = each.groupBy("token").agg(F.count("*").alias("held_by"))
    place = F.pmod(F.xxhash64("token"), F.lit(64 * SKETCH_WORDS)).cast("int")
    each = each.join(counts, "token").withColumns({"word": F.floor(place / 64), "bit": F.call_function("shiftleft", F.lit(1).cast("bigint"), place % 64)})
    ranked = each.groupBy("id", "n").agg(
        F.array_sort(F.collect_list(F.struct("held_by", "token"))).alias("ranked"),
        F.array(*(F.bit_xor(F.when(F.col("word") == i, F.col("bit")).otherwise(0)) for i in range(SKETCH_WORDS))).alias("sketch"),
    )
    kept = F.col("n") - F.ceil(F.col("n") * SHARED / OF) + 1
    return ranked.select("id", "n", "sketch", F.explode(F.slice("ranked", 1, kept.cast("int"))).alias("rare")).select("id", "n", "sketch", "rare.token")


def may_link(a: str, b: str) -> Column:
    """Whether the sizes and sketches of two sets, columns that start with ``a`` and ``b``, leave room for a link.

    Sketches differ in no more bits than there are tokens in only one of the sets.
    """
    sizes = OF * F.least(f"{a}n", f"{b}n") >= SHARED * F.greatest(f"{a}n", f"{b}n")
    apart = reduce(Column.__add__, (F.bit_count(F.col(f"{a}sketch")[i].bitwiseXOR(F.col(f"{b}sketch")[i])) for i in range(SKETCH_WORDS)))
    return sizes & ((OF + SHARED) * apart <= (OF - SHARED) * (F.col(f"{a}n") + F.col(f"{b}n")))


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of pairs (a, b) of ids, those that share enough tokens."""
    left, right = (sets.select(F.col("id").alias(side), F.col("tokens").alias(f"{side}_tokens")) for side in ("a", "b"))
    both = F.size(F.array_intersect("a_tokens", "b_tokens"))
    either = F.size("a_tokens") + F.size("b_tokens") - both
    return pairs.join(left, "a").join(right, "b").where(OF * both >= SHARED * either).select("a", "b")


def connected(links: DataFrame) -> DataFrame:
    """id and root, the smallest id that ``links`` (a, b) lead to, of every id in them.

    Every step takes over the smallest root among an id's neighbours, and then
    that root's own root, so that long chains shrink fast.
    """
    edges = stored(links.union(links.select("b", "a")).distinct(), "family-links")
    roots = edges.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("root"))
    changed = True
    while changed:
        roots = stored(roots, "family-roots")
        near = edges.join(roots.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("root").alias("near"))
        taken = roots.join(near, "id").select("id", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("further"))
        after = stored(taken.join(further, "root").select("id", "old", F.least("root", "further").alias("root")), "family-steps")
        changed = not after.where("root < old").isEmpty()
        roots = after.select("id", "root")
    return roots


def text_families(texts: DataFrame) -> DataFrame:
    """text and family, the smallest text that links reach, of every distinct ``text``.

    Texts with the same tokens belong together; a text without tokens is a
    family of its own, and null texts are left out.
    """
    keyed = stored(token_sets(texts.where("text is not null").select("text").distinct()), "family-texts")
    sets = keyed.where("id is not null").select("id", "tokens").dropDuplicates(["id"])
    rare = stored(rarest_tokens(sets), "family-tokens")
    hubs = rare.groupBy("token").agg(F.min_by(F.struct("id", "n", "sketch"), "id").alias("a"), F.count("*").alias("met")).where("met > 1")
    near_hub = rare.join(hubs, "token").where((F.col("a.id") < F.col("id")) & may_link("a.", ""))
    links = stored(linked(near_hub.select(F.col("a.id").alias("a"), F.col("id").alias("b")).distinct(), sets), "family-hub-links")

    # Texts that share a rare token but did not come together yet. The largest
    # group under a token is compared with the others, never within itself.
    placed = rare.join(connected(links), "id", "left").select("token", "id", "n", "sketch", F.coalesce("root", "id").alias("root"))
    groups = placed.groupBy("token", "root").agg(F.count("*").alias("members"))
    largest = groups.groupBy("token").agg(F.max_by("root", F.struct("members", "root")).alias("largest"), F.count("*").alias("groups"))
    placed = placed.join(largest.where("groups > 1"), "token").withColumn("in_largest", F.expr("root = largest"))
    a, b = (placed.select("token", *(F.col(name).alias(f"{side}_{name}") for name in ("id", "n", "sketch", "root", "in_largest"))) for side in "ab")
    apart = (F.col("a_root") != F.col("b_root")) & (F.col("b_in_largest") | (F.col("a_root") < F.col("b_root")))
    met = a.where("not a_in_largest").join(b, "token").where(apart & may_link("a_", "b_")).select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct()

    roots = connected(links.union(linked(met, sets)))
    group = F.coalesce("root", "id", F.concat(F.lit("text "), "text"))
    grouped = keyed.join(roots, "id", "left").select("text", group.alias("group"))
    return grouped.join(grouped.groupBy("group").agg(F.min("text").alias("family")), "group").select("text", "family")


def known_families(texts: DataFrame, families: DataFrame) -> DataFrame:
    """text and family of every distinct ``text``, looked up in ``families`` (text, family) found earlier.

    A text that was not there gets the smallest family with a text it is
    linked to, or null if there is none.
    """
    new = token_sets(texts.where("text is not null").select("text").distinct())
    exact = new.join(families, "text", "left")
    unseen = stored(exact.where("family is null").drop("family"), "unseen-texts")
    known = token_sets(families).join(families, "text").where("id is not null")
    of_set = known.groupBy("id").agg(F.min("family").alias("family"))
    sets = stored(known.select("id", "tokens").union(unseen.where("id is not null").select("id", "tokens")).dropDuplicates(["id"]), "family-sets")
    rare = stored(rarest_tokens(sets), "family-tokens")
    a, b = (
        rare.join(own, "id").select("token", *(F.col(name).alias(f"{side}_{name}") for name in ("id", "n", "sketch")))
        for side, own in (("a", unseen.select("id").distinct()), ("b", of_set.select("id")))
    )
    met = a.join(b, "token").where(may_link("a_", "b_")).select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct()
    near = linked(met, sets).join(of_set.withColumnRenamed("id", "b"), "b")
    near = near.groupBy(F.col("a").alias("id")).agg(F.min("family").alias("family"))
    return exact.where("family is not null").select("text", "family").union(unseen.join(near, "id", "left").select("text", "family"))
