"""Text encoders: text to a fixed-width vector, on the executors.

* ``hashed``: an offline, deterministic bag of tokens. The lower-cased text is
  split into runs of word characters and single other non-space characters;
  the first 128 tokens each add a signed one-hot vector whose position and
  sign come from the MD5 of the token; the sum is divided by the number of
  tokens. It is pure Spark SQL. It captures token overlap, not meaning.
* the transformer of ``text_encoder``, read from its tables.
* precomputed vectors: any ``array<float>`` column, such as cached vectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anomalog.functions.text import PY_SPACE_CHARS, WORD_CHAR

MAX_TOKENS = 128
HASHED_DIM = 64
# A token: a run of word characters, or any other single non-space character.
TOKEN_PATTERN = WORD_CHAR + "+|[^\\p{L}\\p{N}_" + PY_SPACE_CHARS + "]"


def hashed_tokens(text: Column, max_tokens: int | None = MAX_TOKENS) -> Column:
    """The first ``max_tokens`` tokens of the lower-cased text, or all of them."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    return tokens if max_tokens is None else F.slice(tokens, 1, max_tokens)


def token_slots(tokens: Column, dim: int = HASHED_DIM) -> Column:
    """Per token: ``pos`` = h mod dim and ``sign`` = ±1 from h div dim, h = MD5 prefix."""
    def slot(t):
        h = F.conv(F.md5(F.encode(t, "UTF-8")).substr(1, 8), 16, 10).cast("bigint")
        return F.struct(
            (h % dim).cast("int").alias("pos"),
            F.when(F.floor(h / dim) % 2 == 0, F.lit(1)).otherwise(F.lit(-1)).alias("sign"),
        )
    return F.transform(tokens, slot)


def hashed_embedding(tokens: Column, dim: int = HASHED_DIM) -> Column:
    """Mean of the tokens' signed one-hot vectors; zeros when there is no token."""
    slots = token_slots(tokens, dim)
    n = F.size(tokens)
    summed = F.aggregate(
        slots,
        F.array_repeat(F.lit(0), dim),
        lambda acc, s: F.transform(acc, lambda v, i: F.when(i == s["pos"], v + s["sign"]).otherwise(v)),
    )
    return F.when(n == 0, F.array_repeat(F.lit(0.0).cast("float"), dim)).otherwise(
        F.transform(summed, lambda v: (v / n).cast("float"))
    )


def token_one_hots(tokens: Column, dim: int = HASHED_DIM) -> Column:
    """Each token's signed one-hot vector: the hashed encoder's per-token states."""
    return F.transform(
        token_slots(tokens, dim),
        lambda s: F.transform(
            F.sequence(F.lit(0), F.lit(dim - 1)),
            lambda i: F.when(i == s["pos"], s["sign"]).otherwise(F.lit(0)).cast("float"),
        ),
    )


def mean_pool(states: Column, mask: Column | None = None, dim: int | None = None) -> Column:
    """Average per-token vectors into one vector, over tokens whose mask is 1.

    Without a mask every token counts. No token gives zeros when ``dim`` is
    known, else an empty array. Pass column references: an expression given
    here would be evaluated again for every output position.
    """
    if mask is None:
        kept = states
    else:
        kept = F.filter(F.arrays_zip(states.alias("s"), mask.alias("m")), lambda z: z["m"] == 1)
        kept = F.transform(kept, lambda z: z["s"])
    n = F.size(kept)
    width = F.lit(dim) if dim is not None else F.size(F.element_at(kept, 1))
    summed = F.transform(
        F.sequence(F.lit(0), width - 1),
        lambda i: F.aggregate(kept, F.lit(0.0).cast("double"), lambda acc, t: acc + F.element_at(t, i + 1).cast("double")),
    )
    pooled = F.transform(summed, lambda v: (v / n).cast("float"))
    if dim is not None:
        return F.when(n == 0, F.array_repeat(F.lit(0.0).cast("float"), dim)).otherwise(pooled)
    return F.when(n == 0, F.array().cast("array<float>")).otherwise(pooled)


def embed_hashed(df: DataFrame, text_col: str, out: str = "vec", dim: int = HASHED_DIM,
                 max_tokens: int | None = MAX_TOKENS) -> DataFrame:
    """Add ``n_tokens`` and the hashed embedding of ``text_col``."""
    with_tokens = df.withColumn("__tokens", hashed_tokens(F.col(text_col), max_tokens))
    return with_tokens.withColumns(
        {"n_tokens": F.size("__tokens").cast("int"), out: hashed_embedding(F.col("__tokens"), dim)}
    ).drop("__tokens")
