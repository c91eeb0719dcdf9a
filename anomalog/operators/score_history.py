"""How scores move over time: thresholds of date ranges, and the shift between two sets of scores."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Size of a day's quantile sketch. Ranks are off by about 0.1 %, a tenth of what
# a threshold may be off by, and a sketch takes up to some 100 KB.
SKETCH_SIZE = 4096

# Ranges of values that ranks are counted in, each by its own task.
RANGES = 256


def daily_summaries(scores: DataFrame) -> DataFrame:
    """day, scored (rows) and sketch of ``scores`` (day, recon_error).

    The sketches can be merged, so the threshold of any range of days follows
    from this table alone.
    """
    return scores.groupBy("day").agg(F.count("*").alias("scored"), F.kll_sketch_agg_double("recon_error", F.lit(SKETCH_SIZE)).alias("sketch"))


def threshold_between(summaries: DataFrame, first: datetime.date, last: datetime.date, p: float = 0.9) -> float | None:
    """The score at percentile ``p`` of the days ``first`` to ``last``, both included; None without scores."""
    merged = summaries.where(F.col("day").between(first, last)).agg(F.count("*").alias("days"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    found = merged.where("days > 0").select(F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias("threshold")).first()
    return found.threshold if found else None


def rolling_thresholds(summaries: DataFrame, days: int = 7, p: float = 0.9) -> DataFrame:
    """day, window_rows and threshold from the ``days`` calendar days before each day.

    Days whose window holds no scores are left out; days after the last one
    with scores are included as long as their window reaches back to it.
    """
    later = F.transform(F.sequence(F.lit(1), F.lit(days)), lambda n: F.date_add("day", n))
    windows = summaries.select(F.explode(later).alias("day"), "scored", "sketch").groupBy("day").agg(
        F.sum("scored").alias("window_rows"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    return windows.select("day", "window_rows", F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias("threshold"))


def flagged_by_threshold(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``thresholds`` of the days that have scores, with scored and flagged: that day's rows, and those above it."""
    # Equal texts have equal scores, so counting them first leaves little to join.
    counts = scores.groupBy("day", "recon_error").agg(F.count("*").alias("n"))
    joined = counts.join(thresholds, "day").groupBy("day", "window_rows", "threshold")
    above = F.when(F.col("recon_error") > F.col("threshold"), F.col("n")).otherwise(0)
    return joined.agg(F.sum("n").alias("scored"), F.sum(above).alias("flagged"))


def _ranked(counts: DataFrame, group: str) -> DataFrame:
    """Add below, up_to and total to distinct (``group``, recon_error) with their number ``n``.

    They are the group's rows under the value, at or under it, and in all. Rows
    are added up within ranges of values first, so that no group is one task.
    """
    cuts = counts.agg(F.percentile_approx("recon_error", [i / RANGES for i in range(1, RANGES)])).first()[0] or []
    place = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))).cast("array<double>"), lambda cut: cut < F.col("recon_error")))
    placed = counts.withColumn("_range", place)
    in_group = Window.partitionBy(group)
    before = in_group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy(group, "_range").agg(F.sum("n").alias("_n"))
    sums = sums.select(group, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(in_group).alias("total"))
    within = F.sum("n").over(Window.partitionBy(group, "_range").orderBy("recon_error"))
    ranked = placed.withColumn("_within", within).join(sums, [group, "_range"]).withColumn("up_to", F.col("_before") + F.col("_within"))
    return ranked.withColumn("below", F.col("up_to") - F.col("n")).drop("_range", "_before", "_within")


def score_shift(scores: DataFrame, reference: DataFrame) -> DataFrame:
    """day and shift: how far each day's scores lie from the reference scores.

    Both tables hold distinct recon_error with their number ``n``, ``scores``
    for each day. The shift is the largest difference, over all values, between
    the shares of rows at or under a value (the Kolmogorov-Smirnov distance).
    It is null without reference scores.
    """
    # Between two scores of a day only the reference share grows, so the largest
    # difference is found at a score of the day or just before one.
    both = reference.select("recon_error", "n").unionAll(scores.select("recon_error", F.lit(0).cast("long")))
    both = both.groupBy("recon_error").agg(F.sum("n").alias("n")).withColumn("all", F.lit(0))
    of_reference = _ranked(both, "all").select(
        "recon_error", *(F.try_divide(name, "total").alias(f"reference_{name}") for name in ("below", "up_to"))
    )
    differences = [F.abs(F.col(name) / F.col("total") - F.col(f"reference_{name}")) for name in ("below", "up_to")]
    days = _ranked(scores.select("day", "recon_error", "n"), "day").join(of_reference, "recon_error")
    return days.groupBy("day").agg(F.max(F.greatest(*differences)).alias("shift"))
