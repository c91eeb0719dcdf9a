"""Personal data: fixed patterns, and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers. The field
finds what they miss. Its nodes are the words that hold a digit or an ``@``.
Neighbours are linked, and so are words far apart that are equal or have the
same digits; a link favours equal labels. Each of these is linked to one that a
pattern matches, if there is any, so distance and number of repetitions don't
weaken the evidence. Loopy message passing then settles
one labelling for the whole document, so a number that is a phone number in one
place is one everywhere. Pattern matches are the evidence it starts from, and
the examples it is trained on.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anomalog.llm.storage import prepare_workers

KINDS = ("email", "ip", "card", "phone")

# Documents with digits or @ that the field is fitted on, in the order of their
# id's hash, and the longest text among them.
FITTED_DOCUMENTS, FITTED_CHARS = 2_000, 20_000

# Probability from which the field adds a span.
LEAST_PROBABILITY = 0.9

# How strongly equal words far apart agree, as a logarithm of odds. The pattern
# matches can't teach it: where they miss a repetition, they would teach the
# opposite.
AGREEMENT = 6.0

FEATURES = 1 << 12

# Messages are passed until none changes by more than SETTLED. In a graph with
# loops they may go back and forth for ever, so there is a last round.
SETTLED, LAST_ROUND = 0.001, 1_000

Span = tuple[int, int, int]  # start, place in KINDS, end

# A match never starts inside a run of digits, so the look-behind changes no
# result; it keeps long runs from being tried at every digit.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARACTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CLUE = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL_CHARACTERS))
        domain = _DOMAIN.match(text, at + 1)
        done = at + 1
        if start < at and domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, sorted by start and kind."""
    if not _CLUE.search(text):
        return []
    digits = lambda match: _NOT_DIGIT.sub("", match[0])
    spans = [(start, 0, end) for start, end in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    spans += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 12 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return sorted(spans)


@dataclass(frozen=True)
class Nodes:
    """The words of a text that may be personal data."""

    starts: list[int]
    ends: list[int]
    keys: list[str]  # equal for words that must agree
    features: np.ndarray  # nodes x features, places in the weight table
    labels: np.ndarray  # 0, or 1 + the kind of the pattern match around it
    links: list[tuple[int, int, int]]  # node, node, 0 for neighbours and 1 for skips


def nodes_of(text: str, spans: list[Span]) -> Nodes:
    starts, ends, keys, features, labels, links = [], [], [], [], [], []
    mentions: dict[str, list[int]] = {}
    at = span = 0
    while clue := _CLUE.search(text, at):
        start = clue.start()
        while start > at and text[start - 1] not in " \t\n\x0b\x0c\r":
            start -= 1
        word = _WORD.match(text, start)
        at = word.end()
        bare = word[0].strip(".,;:!?()[]{}<>\"'|")
        if not bare:
            continue
        start += word[0].find(bare)
        digits = _NOT_DIGIT.sub("", bare)
        key = digits if len(digits) >= 5 else bare.lower()
        shape = re.sub(r"[0-9]", "0", re.sub(r"[^\W\d_]+", "a", bare))[:40]
        before = text[max(0, word.start() - 16) : word.start()].split()[-1:]
        after = text[at : at + 16].split()[:1]
        own = [f"shape {shape}", f"digits {min(len(digits), 20)}", f"at {'@' in bare}", f"before {before}", f"after {after}", "any"]
        while span < len(spans) and spans[span][2] <= start:
            span += 1
        node = len(starts)
        labels.append(next((1 + k for s, k, e in spans[span : span + 4] if s < start + len(bare) and start < e), 0))
        if node and text[ends[-1] : start].strip(" ()") == "":
            links.append((node - 1, node, 0))
        mentions.setdefault(key, []).append(node)
        starts.append(start)
        ends.append(start + len(bare))
        keys.append(key)
        features.append([zlib.crc32(f.encode()) % FEATURES for f in own])
    for same in mentions.values():
        centre = next((node for node in same if labels[node]), same[0])
        links += [(centre, node, 1) for node in same if node != centre]
    return Nodes(starts, ends, keys, np.array(features, dtype=np.int64).reshape(len(starts), 6), np.array(labels, dtype=np.int64), links)


@dataclass(frozen=True)
class SkipChainField:
    """Weights of word features, and of label pairs along neighbour and skip links."""

    words: np.ndarray
    pairs: np.ndarray

    def probabilities(self, nodes: Nodes) -> np.ndarray:
        """Label probabilities of every node after loopy message passing."""
        own = self.words[nodes.features].sum(axis=1)
        known = np.flatnonzero(nodes.labels)
        own[known] = -30.0
        own[known, nodes.labels[known]] = 0.0
        links = np.array(nodes.links, dtype=np.int64).reshape(-1, 3)
        source = np.concatenate([links[:, 0], links[:, 1]])
        target = np.concatenate([links[:, 1], links[:, 0]])
        weights = np.concatenate([self.pairs[links[:, 2]], self.pairs[links[:, 2]].transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), -len(links))
        messages = np.zeros((len(source), own.shape[1]))
        belief = own
        for _ in range(LAST_ROUND if len(links) else 0):
            sent = (belief[source] - messages[back])[:, :, None] + weights
            new = np.logaddexp.reduce(sent, axis=1)
            change = 0.5 * (new - new.max(axis=1, keepdims=True) - messages)
            messages = messages + change
            belief = own.copy()
            np.add.at(belief, target, messages)
            if np.abs(change).max() <= SETTLED:
                break
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)

    def added_spans(self, text: str, spans: list[Span]) -> list[Span]:
        """Words outside pattern matches that are personal data; linked neighbours of one kind are one span."""
        nodes = nodes_of(text, spans)
        if not len(nodes.labels) or nodes.labels.all():
            return []
        chance = self.probabilities(nodes)
        kind = chance.argmax(axis=1)
        new = (nodes.labels == 0) & (kind > 0) & (chance.max(axis=1) >= LEAST_PROBABILITY)
        joined = {b for a, b, skip in nodes.links if not skip and new[a] and new[b] and kind[a] == kind[b]}
        found: list[Span] = []
        for node in np.flatnonzero(new).tolist():
            start = found.pop()[0] if node in joined else nodes.starts[node]
            found.append((start, int(kind[node]) - 1, nodes.ends[node]))
        return found


def _taught(nodes: Nodes) -> np.ndarray:
    """Nodes whose labels can be learned from: not those that repeat a long number which a pattern matches elsewhere in the text."""
    matched = {key for key, label in zip(nodes.keys, nodes.labels) if label and len(key) >= 5 and key.isdigit()}
    return np.array([bool(label) or key not in matched for key, label in zip(nodes.keys, nodes.labels)], dtype=bool)


def fitting_texts(docs: DataFrame, most: int = FITTED_DOCUMENTS) -> list[str]:
    """The texts that can teach the field, the first ``most`` in the order of their id's hash.

    Only documents with small hashes are searched and sorted, about four times
    as many as needed in the whole table, however many partitions it has. Where
    too few of them have digits or @, more hashes are taken in.
    """
    place = F.xxhash64("doc_id")
    share = 4 * most / max(1, docs.count())
    while True:
        some = docs.select("doc_id", "text")
        if share < 1:
            some = some.where(place < F.lit(int(share * 2**64) - 2**63))
        some = some.where(F.col("text").rlike("[0-9@]") & (F.length("text") <= FITTED_CHARS))
        texts = some.orderBy(place, "doc_id", "text").limit(most).toArrow()["text"].to_pylist()
        if share >= 1 or len(texts) == most:
            return texts
        share *= 4


def fit(docs: DataFrame, steps: int = 150) -> SkipChainField:
    """A field fitted on the pattern matches of a bounded sample of documents.

    Word weights are a softmax regression of the labels. Weights of neighbours
    are the logarithm of how much more often two labels meet than by chance.
    Without any match the field adds nothing.
    """
    texts = fitting_texts(docs)
    parts = [nodes_of(text, pattern_spans(text)) for text in texts]
    n_labels = 1 + len(KINDS)
    words = np.zeros((FEATURES, n_labels))
    near, apart = np.ones((n_labels, n_labels)), AGREEMENT * np.eye(n_labels)
    if not parts:
        return SkipChainField(words, np.stack([np.zeros_like(near), apart]))
    taught = [_taught(p) for p in parts]
    features = np.concatenate([p.features[t] for p, t in zip(parts, taught)])
    labels = np.concatenate([p.labels[t] for p, t in zip(parts, taught)])
    wanted = np.eye(n_labels)[labels]
    for _ in range(steps):
        scores = words[features].sum(axis=1)
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = wanted - chance / chance.sum(axis=1, keepdims=True)
        change = np.zeros_like(words)
        seen = np.bincount(features.ravel(), minlength=FEATURES)[:, None]
        for column in features.T:
            np.add.at(change, column, error)
        words += change / (seen + 20.0) - 0.01 * words  # rare features stay weak
    for part in parts:
        for a, b, skip in part.links:
            if not skip:
                near[part.labels[a], part.labels[b]] += 1
    near /= near.sum()
    near = np.log(near / np.outer(near.sum(axis=1), near.sum(axis=0)))
    return SkipChainField(words, np.stack([near, apart]))


def find_personal_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """doc_id and spans: an array of (start, kind, end, added) in code points, end exclusive.

    Spans are sorted by start and then kind; ``added`` marks those of the
    field. Null, empty and harmless texts have an empty array. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    sent = spark.sparkContext.broadcast(field)
    names = {"start": pa.int32(), "kind": pa.string(), "end": pa.int32(), "added": pa.bool_()}

    def spans_of(text: str) -> list[dict]:
        known = pattern_spans(text)
        found = [(*s, False) for s in known] + [(*s, True) for s in (sent.value.added_spans(text, known) if _CLUE.search(text) else [])]
        return [{"start": s, "kind": KINDS[k], "end": e, "added": a} for s, k, e, a in sorted(found)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array([spans_of(text.as_py() or "") for text in batch["text"]], pa.list_(pa.struct(names)))
            yield pa.record_batch([batch["doc_id"], spans], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, spans array<struct<start:int,kind:string,end:int,added:boolean>>")
