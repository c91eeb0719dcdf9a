"""Byte-level BPE encoding and decoding with a published vocabulary.

The vocabulary is a ``tokenizer.json`` file: byte-level pieces, ranked merges
and special tokens. A text is cut into special tokens and pieces; each piece
is merged with a segment tree over the ranks of its adjacent pairs, whose root
names the leftmost pair of lowest rank. A merge changes two pairs, so it costs
a logarithmic update, and a piece of n bytes costs n log n however long it is.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from anomalog.llm.storage import prepare_workers
from anomalog.llm.words import slices

# The split rule of the byte-level vocabulary: words, contractions, numbers and
# other symbols (each with a leading space) and white space.
SPLIT_PATTERN = r" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Pieces whose ids a worker remembers. This bounds memory only: a piece that
# was forgotten is encoded again.
REMEMBERED_PIECES = 150_000

# Pieces up to this many bytes are merged side by side, so many at a time.
SHORT_PIECE = 64
SIDE_BY_SIDE = 4096

# Texts are encoded in groups of about this many bytes.
GROUP_BYTES = 1 << 21

NO_PAIR = 1 << 62
NO_RANK = 1 << 40


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbols = {b: chr(b) for b in printable}
    for b in range(256):
        symbols.setdefault(b, chr(256 + len(symbols) - len(printable)))
    return [symbols[b] for b in range(256)]


class PairTree:
    """Minimum over the pair ranks of one piece; ties go to the leftmost pair."""

    def __init__(self, ranks: list[int]) -> None:
        self.leaves = 1 << max(0, len(ranks) - 1).bit_length()
        # A value carries its position in the low bits, so the minimum is leftmost.
        self.shift = self.leaves.bit_length()
        values = [(rank << self.shift) | i for i, rank in enumerate(ranks)]
        self.nodes = [NO_PAIR << self.shift] * self.leaves + values + [NO_PAIR << self.shift] * (self.leaves - len(ranks))
        for i in range(self.leaves - 1, 0, -1):
            self.nodes[i] = min(self.nodes[2 * i], self.nodes[2 * i + 1])

    def best(self) -> tuple[int, int]:
        """(rank, position) of the pair to merge next."""
        return self.nodes[1] >> self.shift, self.nodes[1] & ((1 << self.shift) - 1)

    def put(self, position: int, rank: int) -> None:
        nodes, i = self.nodes, self.leaves + position
        nodes[i] = (rank << self.shift) | position
        while i > 1:
            i >>= 1
            least = min(nodes[2 * i], nodes[2 * i + 1])
            if nodes[i] == least:
                return
            nodes[i] = least


class PairForest:
    """One pair tree for each of many short pieces, updated side by side in one array."""

    SHIFT = 8

    def __init__(self, ranks: np.ndarray) -> None:
        """``ranks``: pieces x pairs, the number of pairs a power of two."""
        self.leaves = ranks.shape[1]
        self.nodes = np.empty((len(ranks), 2 * self.leaves), dtype=np.int64)
        self.nodes[:, self.leaves :] = (ranks << self.SHIFT) | np.arange(self.leaves)
        for i in range(self.leaves - 1, 0, -1):
            np.minimum(self.nodes[:, 2 * i], self.nodes[:, 2 * i + 1], out=self.nodes[:, i])

    def best(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        top = self.nodes[rows, 1]
        return top >> self.SHIFT, top & ((1 << self.SHIFT) - 1)

    def put(self, rows: np.ndarray, position: np.ndarray, ranks: np.ndarray | int) -> None:
        i = self.leaves + position
        self.nodes[rows, i] = (ranks << self.SHIFT) | position
        for _ in range(self.leaves.bit_length() - 1):
            i = i >> 1
            self.nodes[rows, i] = np.minimum(self.nodes[rows, 2 * i], self.nodes[rows, 2 * i + 1])


class BytePairCodec:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        symbols = byte_symbols()
        vocab = spec["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.byte_ids = np.array([vocab[s] for s in symbols])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        keys = np.array([(a << 32) | b for a, b in self.merges])
        by_key = np.argsort(keys)
        self.pair_keys = np.append(keys[by_key], NO_PAIR)
        self.pair_ranks = np.append(np.array([rank for rank, _ in self.merges.values()])[by_key], NO_RANK)
        self.merged_ids = np.zeros(len(pairs), dtype=np.int64)
        for rank, merged in self.merges.values():
            self.merged_ids[rank] = merged

        as_byte = {s: b for b, s in enumerate(symbols)}
        special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.special = {text: np.uint32(i).tobytes() for text, i in special.items()}
        self.token_bytes = [b""] * (1 + max([*vocab.values(), *special.values()]))
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(as_byte[c] for c in token) if all(c in as_byte for c in token) else token.encode()
        for token, i in special.items():
            self.token_bytes[i] = token.encode()
        longest_first = sorted(special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if special else None
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of token ids; NO_RANK where they never merge or one id is negative."""
        keys = (left << 32) | right
        at = np.searchsorted(self.pair_keys[:-1], keys)
        return np.where((self.pair_keys[at] == keys) & (right >= 0), self.pair_ranks[at], NO_RANK)

    def merged_short(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of pieces of at most SHORT_PIECE bytes, merged side by side."""
        lengths = np.array([len(p) for p in pieces])
        width = 1 << int(lengths.max() - 1).bit_length()
        column = np.arange(width)
        filled = column < lengths[:, None]
        ids = np.full((len(pieces), width + 1), -1, dtype=np.int64)
        ids[:, :-1][filled] = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        after = np.where(column + 1 < lengths[:, None], column + 1, width)
        before = np.tile(np.arange(-1, width), (len(pieces), 1))
        forest = PairForest(self.ranks_of(ids[:, :-1], ids[:, 1:]))
        rows = np.arange(len(pieces))
        while len(rows):
            rank, left = forest.best(rows)
            more = rank < NO_RANK
            rows, rank, left = rows[more], rank[more], left[more]
            right = after[rows, left]
            following = after[rows, right]
            ids[rows, left] = self.merged_ids[rank]
            ids[rows, right] = -1
            after[rows, left] = following
            before[rows, following] = left
            forest.put(rows, right, NO_RANK)
            forest.put(rows, left, self.ranks_of(ids[rows, left], ids[rows, following]))
            inner = before[rows, left] >= 0
            own, at = rows[inner], left[inner]
            previous = before[own, at]
            forest.put(own, previous, self.ranks_of(ids[own, previous], ids[own, at]))
        kept = ids >= 0
        packed = ids[kept].astype("<u4").tobytes()
        ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def merged_long(self, data: bytes) -> bytes:
        """Packed ids of one piece of any length."""
        ids = self.byte_ids[np.frombuffer(data, dtype=np.uint8)].tolist()
        none = (NO_RANK, -1)
        rank_of = lambda a, b: self.merges.get((ids[a], ids[b]), none)[0]
        tree = PairTree([*(rank_of(i, i + 1) for i in range(len(ids) - 1)), NO_RANK])
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        while True:
            rank, left = tree.best()
            if rank >= NO_RANK:
                return np.array([i for i in ids if i >= 0], dtype="<u4").tobytes()
            right = after[left]
            ids[left] = self.merges[ids[left], ids[right]][1]
            ids[right] = -1
            following = after[left] = after[right]
            tree.put(right, NO_RANK)
            tree.put(left, NO_RANK if following < 0 else rank_of(left, following))
            if following >= 0:
                before[following] = left
            if before[left] >= 0:
                tree.put(before[left], rank_of(before[left], left))

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces not met before and remember them."""
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > REMEMBERED_PIECES:
            self.known.clear()
            new = list(pieces)
        groups: dict[int, list[str]] = {}
        for piece in new:
            size = len(piece.encode())
            groups.setdefault((size - 1).bit_length() if size <= SHORT_PIECE else -1, []).append(piece)
        for piece in groups.pop(-1, []):
            self.known[piece] = self.merged_long(piece.encode())
        for group in groups.values():
            for i in range(0, len(group), SIDE_BY_SIDE):
                some = group[i : i + SIDE_BY_SIDE]
                self.known.update(zip(some, self.merged_short([p.encode() for p in some])))

    def pieces(self, text: str) -> list[str]:
        """The text cut into special tokens and pieces to merge."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return self.split(text)
        return [p for part in self.special_pattern.split(text) for p in ([part] if part in self.special else self.split(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self.pieces(text) for text in texts]
        self.learn(set(chain.from_iterable(cut)) - self.special.keys())
        self.known.update(self.special)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are not UTF-8 become U+FFFD."""
        ids = np.frombuffer(packed, dtype="<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(tokenizer_json: str) -> BytePairCodec:
    """One codec per vocabulary in each worker process."""
    return BytePairCodec(tokenizer_json)


def read_vocabulary(path: str) -> str:
    """Text of a ``tokenizer.json`` file; under 2 MB, so it travels with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Token ids of every text: doc_id, ids (packed little-endian 32-bit integers).

    Works on columns doc_id and text and ignores all others. A null text counts
    as empty and gives no ids. Repeated rows give repeated results.
    """
    prepare_workers(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec(vocabulary.value)
        for batch in batches:
            for part in slices(batch, "text", GROUP_BYTES):
                ids = encoder.encode([t or "" for t in part["text"].to_pylist()])
                yield pa.record_batch([part["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Texts of packed ids: doc_id, ids, text. Null ids count as none and give an empty text."""
    prepare_workers(encoded.sparkSession)
    vocabulary = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = codec(vocabulary.value)
        for batch in batches:
            texts = pa.array([decoder.decode(i.as_py() or b"") for i in batch["ids"]], pa.string())
            yield pa.record_batch([batch["doc_id"], batch["ids"], texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids binary, text string")
