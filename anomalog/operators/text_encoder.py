"""A small transformer text encoder that runs on the executors from two tables.

``encoder_vocab`` holds the word pieces with their starting vectors and
``encoder_weights`` the parameters, so no model file and no model library is
needed. A text is lower-cased, cut into words, punctuation marks and single CJK
ideographs, and each word into the longest pieces of the vocabulary, from left
to right; a word that cannot be covered becomes ``[UNK]``. At most 128 tokens
count, with ``[CLS]`` in front and ``[SEP]`` at the end.

Position vectors are added to the pieces' vectors and normalised. Each
attention layer then adds what the tokens read from each other, and a
two-layer network with GELU between; both sums are normalised. The text's
vector is the mean over its tokens. Texts of equal length are computed
together, so padding never enters a result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENCODER_NAME = "word-piece-transformer"
MAX_TOKENS = 128
HEADS = 4
NORM_EPSILON = 1e-12
LONGEST_WORD = 100
PAD, UNKNOWN, START, END = "[PAD]", "[UNK]", "[CLS]", "[SEP]"

# Parameters reach every task, so their number is checked before they are read.
MOST_PARAMETERS = 20_000_000

# Values computed at a time: few enough to stay in the processor's cache.
VALUES_AT_ONCE = 300_000
# Stretches of text without white space whose ids are remembered.
REMEMBERED_PARTS = 100_000
# Sums of 128 powers of e up to this one, and down to its inverse, fit single precision.
LARGEST_EXPONENT = 60

# Padded token lists have a length that is a multiple of this.
PAD_TO = 8

WORDS = regex.compile(r"[\p{Han}]|[!-/:-@\[-`{-~]|\p{P}|[^\s\p{P}\p{Han}!-/:-@\[-`{-~]+")

# Control characters that are not white space do not count.
CONTROL = regex.compile(r"[\p{Cc}\p{Cf}--[\t\n\r]]", regex.V1)

# The share of the normal distribution above x >= 0 is exp(-x * x / 2) times a
# smooth function of 1 / (1 + x / 3), which a short polynomial follows.
_PLACES = (np.cos(np.pi * (np.arange(2_000) + 0.5) / 2_000) + 1.25) / 2.25
_SHARES = [0.5 * math.erfc(x / math.sqrt(2.0)) * math.exp(x * x / 2) for x in 3 / _PLACES - 3]
_TAIL = [float(c) for c in np.polynomial.Polynomial.fit(_PLACES, _SHARES, 9).convert().coef[::-1]]


def gelu(x: np.ndarray) -> np.ndarray:
    """x times the share of the normal distribution below x, to about eight digits, or as many as x holds."""
    size = np.abs(x)
    place = size / 3
    place += 1
    np.reciprocal(place, out=place)
    above = place * _TAIL[0]
    for factor in _TAIL[1:-1]:
        above += factor
        above *= place
    above += _TAIL[-1]
    above *= size
    size *= size
    size *= -0.5
    above *= np.exp(size, out=size)
    return np.subtract(np.maximum(x, 0, out=place), above, out=above)


def _normalised(x: np.ndarray, norm: dict[str, np.ndarray]) -> np.ndarray:
    """Each row of the matrix with mean 0 and spread 1, then weighted and shifted."""
    width = x.shape[1]
    out = x - x @ np.full((width, 1), 1.0 / width, x.dtype)
    spread = np.sqrt(np.einsum("ij,ij->i", out, out) / width + NORM_EPSILON)
    out /= spread[:, None]
    out *= norm["weight"]
    out += norm["bias"]
    return out


def _dense(x: np.ndarray, part: dict[str, np.ndarray]) -> np.ndarray:
    out = x @ part["weight"].T
    out += part["bias"]
    return out


@dataclass
class TextEncoder:
    """The vocabulary and parameters, as NumPy arrays. Texts are computed in their precision."""

    ids: dict[str, int]
    vectors: np.ndarray
    layers: dict[int, dict[str, dict[str, np.ndarray]]]
    heads: int = HEADS
    known: dict[str, list[int]] = field(default_factory=dict)

    @property
    def width(self) -> int:
        return self.vectors.shape[1]

    def word_ids(self, word: str) -> list[int]:
        """The longest pieces that cover a word, or the unknown token."""
        pieces, at = [], 0
        if len(word) <= LONGEST_WORD:
            while at < len(word):
                front = "##" if at else ""
                end = next((e for e in range(len(word), at, -1) if front + word[at:e] in self.ids), None)
                if end is None:
                    break
                pieces.append(self.ids[front + word[at:end]])
                at = end
        return pieces if at == len(word) else [self.ids[UNKNOWN]]

    def token_ids(self, text: str) -> list[int]:
        """At most MAX_TOKENS ids, the start and end tokens included."""
        if len(self.known) > REMEMBERED_PARTS:
            self.known.clear()
        ids = [self.ids[START]]
        for part in CONTROL.sub("", text).lower().split():
            if part not in self.known:
                words = islice(WORDS.finditer(part), MAX_TOKENS)
                self.known[part] = [piece for word in words for piece in self.word_ids(word[0])]
            ids += self.known[part]
            if len(ids) >= MAX_TOKENS:
                break
        return [*ids[: MAX_TOKENS - 1], self.ids[END]]

    def vectors_of(self, tokens: np.ndarray) -> np.ndarray:
        """One vector for each row of ``tokens``, which all have the same length."""
        n, length = tokens.shape
        # One row for each token of each text, so that a layer is one matrix product.
        x = (self.vectors[tokens] + self.layers[0]["position"]["weight"][:length]).reshape(-1, self.width)
        x = _normalised(x, self.layers[0]["norm"])
        size = self.width // self.heads
        ones = np.ones((length, 1), x.dtype)
        for number in sorted(self.layers)[1:]:
            layer = self.layers[number]
            three = {name: np.concatenate([layer[part][name] for part in ("query", "key", "value")]) for name in ("weight", "bias")}
            query, key, value = _dense(x, three).reshape(n, length, 3, self.heads, size).transpose(2, 0, 3, 1, 4)
            query *= 1 / math.sqrt(size)
            scores = query @ key.transpose(0, 1, 3, 2)
            if max(scores.max(), -scores.min()) > LARGEST_EXPONENT:
                scores -= scores.max(axis=-1, keepdims=True)
            np.exp(scores, out=scores)
            read = scores @ value
            read /= scores @ ones
            read = read.transpose(0, 2, 1, 3).reshape(-1, self.width)
            x = _normalised(x + _dense(read, layer["attention_out"]), layer["attention_norm"])
            x = _normalised(x + _dense(gelu(_dense(x, layer["ffn_in"])), layer["ffn_out"]), layer["ffn_norm"])
        return x.reshape(n, length, self.width).mean(axis=1)

    def embed(self, texts: list[str]) -> np.ndarray:
        """The texts' vectors, in order."""
        by_length = defaultdict(list)
        tokens = [self.token_ids(text) for text in texts]
        for i, ids in enumerate(tokens):
            by_length[len(ids)].append(i)
        out = np.empty((len(texts), self.width), self.vectors.dtype)
        for length, rows in by_length.items():
            step = max(1, VALUES_AT_ONCE // (length * (self.heads * length + 4 * self.width)))
            for at in range(0, len(rows), step):
                some = rows[at : at + step]
                out[some] = self.vectors_of(np.array([tokens[i] for i in some]))
        return out


def load_encoder(vocabulary: DataFrame, weights: DataFrame) -> TextEncoder:
    """Restore the encoder from its tables; raises if they are too large or have gaps.

    Vectors are kept in single precision, so parameters are too: texts are
    computed in about half the time.
    """
    pieces = vocabulary.agg(F.count("*").alias("n"), F.max(F.size("vec")).alias("width")).first()
    if pieces.n * (pieces.width or 0) + weights.count() > MOST_PARAMETERS:
        raise ValueError("the text encoder is too large to send to every task")
    rows = vocabulary.select("token_id", "piece", "vec").orderBy("token_id").collect()
    ids = {row.piece: i for i, row in enumerate(rows)}
    missing = [piece for piece in (PAD, UNKNOWN, START, END) if piece not in ids]
    if missing or [row.token_id for row in rows] != list(range(len(rows))):
        raise ValueError(f"the encoder's vocabulary has gaps: {missing or 'token_id'}")
    layers: dict = defaultdict(lambda: defaultdict(dict))
    table = weights.select("layer", "part", "param", "out_idx", "in_idx", "value").toPandas()
    for (layer, part, param), cells in table.groupby(["layer", "part", "param"]):
        out, into = cells["out_idx"].to_numpy(int), cells["in_idx"].fillna(0).to_numpy(int)
        values = np.full((out.max() + 1, into.max() + 1), np.nan)
        values[out, into] = cells["value"]
        if np.isnan(values).any():
            raise ValueError(f"the encoder's {part} {param} of layer {layer} has gaps")
        layers[int(layer)][part][param] = (values if cells["in_idx"].notna().any() else values[:, 0]).astype(np.float32)
    return TextEncoder(ids, np.array([row.vec for row in rows], dtype=np.float32), {n: dict(parts) for n, parts in layers.items()})


def _each_batch(texts: DataFrame, encoder: TextEncoder, text_col: str, schema: str, columns) -> DataFrame:
    """Append what ``columns(encoder, texts)`` gives to every row, batch by batch."""
    shared = texts.sparkSession.sparkContext.broadcast(encoder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = columns(shared.value, [text or "" for text in batch[text_col].to_pylist()])
            yield pa.record_batch([*batch.columns, *new.values()], [*batch.schema.names, *new])

    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema)
    return texts.mapInArrow(run, f"{own}, {schema}")


def tokenize(texts: DataFrame, encoder: TextEncoder, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``input_ids`` and ``attention_mask`` (1 for tokens, 0 for padding).

    Lists are padded to the next multiple of PAD_TO, so texts of similar
    length can be stacked and a text's row does not depend on its neighbours.
    A null text counts as empty.
    """

    def columns(own: TextEncoder, batch: list[str]) -> dict[str, pa.Array]:
        tokens = [own.token_ids(text) for text in batch]
        gaps = [-len(ids) % PAD_TO for ids in tokens]
        return {
            "n_tokens": pa.array(map(len, tokens), pa.int32()),
            "input_ids": pa.array([ids + [own.ids[PAD]] * gap for ids, gap in zip(tokens, gaps)], pa.list_(pa.int32())),
            "attention_mask": pa.array([[1] * len(ids) + [0] * gap for ids, gap in zip(tokens, gaps)], pa.list_(pa.int32())),
        }

    return _each_batch(texts, encoder, text_col, "n_tokens int, input_ids array<int>, attention_mask array<int>", columns)


def embed(texts: DataFrame, encoder: TextEncoder, text_col: str = "text") -> DataFrame:
    """Add ``vec``, the vector of every text; pass distinct texts to embed each once."""

    def columns(own: TextEncoder, batch: list[str]) -> dict[str, pa.Array]:
        vectors = own.embed(batch).astype(np.float32)
        return {"vec": pa.FixedSizeListArray.from_arrays(pa.array(vectors.ravel()), own.width).cast(pa.list_(pa.float32()))}

    return _each_batch(texts, encoder, text_col, "vec array<float>", columns)
