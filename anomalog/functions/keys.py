"""Deterministic keys: hold-out buckets, shuffle orders and stable row ids.

All of them are hashes of the row's own key, so they do not depend on
partitioning, file order or reruns, unlike ``randomSplit`` or
``monotonically_increasing_id``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
TRAIN_PERCENT = 70


def split_bucket(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Bucket 0..99 from the MD5 of ``'<seed>:<key>'``.

    The first eight hexadecimal digits of the digest are read as an unsigned
    32-bit integer and taken modulo 100.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(digest.substr(1, 8), 16, 10).cast("bigint") % 100).cast("int")


def split_side(bucket: Column, train_percent: int = TRAIN_PERCENT) -> Column:
    """``'train'`` for buckets below ``train_percent``, else ``'test'``."""
    return F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("test"))


def shuffle_key(seed: int, epoch: Column, key: Column) -> Column:
    """A pseudo-random 64-bit order key for ``key`` in one epoch."""
    return F.xxhash64(F.lit(seed).cast("bigint"), epoch.cast("bigint"), key.cast("bigint"))


def stable_row_id(file_name: Column, line_no: Column) -> Column:
    """A 64-bit id for the line ``line_no`` of file ``file_name``.

    The file's 64-bit hash plus the line number, wrapped to a signed 64-bit
    value: lines of one file always get distinct ids, and two files can only
    clash when their hashes fall within a file's length of each other. It
    depends on nothing but the pair, so reruns, file order and partitioning
    do not change it.
    """
    total = F.xxhash64(file_name).cast("decimal(21,0)") + line_no.cast("decimal(21,0)")
    two_to_64 = F.expr("CAST('18446744073709551616' AS DECIMAL(21,0))")
    wrapped = F.when(total > F.lit(2**63 - 1), total - two_to_64).otherwise(total)
    return wrapped.cast("bigint")
