"""Allow and block URLs by host and path rules, however long the rule list.

A rule such as ``example.org/es/`` fits the host, its subdomains and every path
that starts with ``/es/``. The rules lie in one file, sorted by the 64-bit hash
of their text. Each executor gets a copy, and its workers map it into memory
together. A URL is looked up by hashing the few rules that could fit it and
searching for all of them at once; the stored text confirms each hit, because
different rules can share a hash.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anomalog.llm.storage import prepare_workers
from anomalog.llm.words import ascii_lower

VERDICTS = ("allow", "block")


def text_hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"))


def write_rules(rules: Mapping[str, str], path: str, hashed: Callable[[str], int] = text_hash) -> None:
    """Write rules (``host/path`` to ``allow`` or ``block``) as a sorted digest file.

    Layout: number of rules and of path lengths, then hashes, text ends, path
    lengths, verdicts and texts. Hosts are lower-cased.
    """
    known = {}
    for rule, verdict in rules.items():
        host, slash, rest = rule.partition("/")
        known[host.lower() + (slash or "/") + rest] = VERDICTS.index(verdict)
    entries = sorted((hashed(rule), rule, verdict) for rule, verdict in known.items())
    texts = [rule.encode() for _, rule, _ in entries]
    lengths = sorted({len(rule) - rule.index("/") for rule in known})
    with open(path, "wb") as file:
        np.array([len(entries), len(lengths)], "<u8").tofile(file)
        np.array([h for h, _, _ in entries], "<u8").tofile(file)
        np.cumsum([0, *map(len, texts)]).astype("<u8").tofile(file)
        np.array(lengths, "<u8").tofile(file)
        np.array([v for _, _, v in entries], "u1").tofile(file)
        file.write(b"".join(texts))


class UrlRules:
    """A digest file mapped into memory."""

    def __init__(self, path: str, hashed: Callable[[str], int] = text_hash) -> None:
        self.hashed = hashed
        data = np.memmap(path, dtype=np.uint8, mode="r")
        n, n_lengths = (int(x) for x in data[:16].view("<u8"))
        ends = 16 + np.cumsum([8 * n, 8 * (n + 1), 8 * n_lengths, n])
        self.hashes, self.ends = data[16 : ends[0]].view("<u8"), data[ends[0] : ends[1]].view("<u8")
        self.path_lengths = data[ends[1] : ends[2]].view("<u8").tolist()
        self.verdicts, self.texts = data[ends[2] : ends[3]], data[ends[3] :]

    def candidates(self, host: str, path: str) -> Iterator[str]:
        """The rules that would fit, most specific first: by length, then by host."""
        labels = host.split(".")
        hosts = [".".join(labels[i:]) for i in range(len(labels))]
        starts = [path[:n] for n in self.path_lengths if n <= len(path)]
        yield from sorted((h + p for h in hosts for p in starts), key=len, reverse=True)

    def find(self, rules: list[str]) -> np.ndarray:
        """Place of each rule in the file, or -1."""
        hashes = np.array([self.hashed(rule) for rule in rules], dtype=np.uint64)
        places = np.searchsorted(self.hashes, hashes)
        found = np.full(len(rules), -1)
        open_ = np.flatnonzero(places < len(self.hashes))
        while len(open_ := open_[self.hashes[places[open_]] == hashes[open_]]):
            for i in open_:
                place = places[i]
                if self.texts[int(self.ends[place]) : int(self.ends[place + 1])].tobytes() == rules[i].encode("utf-8", "surrogatepass"):
                    found[i] = place
            places[open_] += 1
            open_ = open_[(found[open_] < 0) & (places[open_] < len(self.hashes))]
        return found

    def judge(self, hosts: list[str], paths: list[str]) -> tuple[list[str | None], list[str]]:
        """The rule that decides each URL, or None, and its verdict; ``allow`` without a rule."""
        of_url = [list(self.candidates(h, p)) for h, p in zip(hosts, paths)]
        places = self.find([rule for own in of_url for rule in own])
        rules, verdicts, at = [], [], 0
        for own in of_url:
            hit = next((i for i in range(len(own)) if places[at + i] >= 0), None)
            rules.append(None if hit is None else own[hit])
            verdicts.append(VERDICTS[0 if hit is None else self.verdicts[places[at + hit]]])
            at += len(own)
        return rules, verdicts


def judge_urls(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """page_id, host, path, rule and verdict of every page's url.

    The host follows the first ``://``, A-Z lower-cased; the path ends before
    ``?`` or ``#``. Both are empty for a null url or one without ``://``, which
    no rule fits. The longest fitting rule decides; of two equally long ones,
    the one with the longer host. Other columns are ignored.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    folder = tempfile.mkdtemp(prefix="anomalog-rules-")
    name = os.path.basename(folder) + ".bin"
    write_rules(rules, os.path.join(folder, name))
    spark.sparkContext.addFile(os.path.join(folder, name))

    url = F.coalesce("url", F.lit(""))
    part = lambda group: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    located = pages.select("page_id", ascii_lower(part(1)).alias("host"), part(2).alias("path"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = UrlRules(SparkFiles.get(name))
        for batch in batches:
            found = index.judge(batch["host"].to_pylist(), batch["path"].to_pylist())
            columns = [*batch.columns, *(pa.array(column, pa.string()) for column in found)]
            yield pa.record_batch(columns, [*batch.schema.names, "rule", "verdict"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return located.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")
