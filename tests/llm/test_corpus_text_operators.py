"""Encoding, line deduplication and decontamination against plain Python versions."""

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from anomalog.llm import bpe, decontamination, line_dedup
from anomalog.llm.queries import line_dedup_documents, token_ids

SCHEMA = "doc_id long, text string, batch int, ids string, n_lines string"
SPACES = " \t\n\x0b\x0c\r"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tables(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, "x", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


ODD_TEXTS = [
    None, "", " ", "\n\n  \n", "don't I'LL we'll", "<|endoftext|>", "a<|endoftext|><|endoftext|> b", "naïve 北京 🎉🎉 ١٢٣",
    "ab" * 5000, "x" * 65, "tab\tcr\r\nend  ", "\x00\x1c\x85 　 x", "the the the", "the the the",
]


def test_ids_equal_the_tokenizers_library_and_decode_back(spark, vocabulary):
    reference = Tokenizer.from_file(vocabulary)
    text = bpe.read_vocabulary(vocabulary)
    ids = bpe.encode_documents(documents(spark, ODD_TEXTS), text)
    rows = bpe.decode_documents(ids, text).orderBy("doc_id").collect()
    assert len(rows) == len(ODD_TEXTS)
    for row, source in zip(rows, ODD_TEXTS):
        assert np.frombuffer(row.ids, "<u4").tolist() == reference.encode(source or "", add_special_tokens=False).ids
        assert row.text == (source or "")
    assert bpe.encode_documents(documents(spark, []), text).count() == 0


def test_whole_table_of_ids(spark, vocabulary):
    reference = Tokenizer.from_file(vocabulary)
    source = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables('odd')}/documents.parquet").collect()}
    for row in token_ids(spark, tables("odd")).collect():
        ids = reference.encode(source[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == sha(source[row.doc_id])


def plain_line_dedup(texts):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(SPACES))
    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc == max(holders[key(x)])]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_line_dedup_of_odd_rows(spark):
    long_line, other = "Accept all cookies now, please", "ÄÖ accept all cookies now"
    texts = [
        None, "", long_line, f"  {long_line.upper()}\t\nown text", f"{long_line}\n{long_line}\n", f"{other}\nshort", other,
        other.replace("Ä", "ä"), "short\nshort", "short", f"\n{long_line}\r\n{long_line}\nrest", "\n" * 300,
    ]
    rows = line_dedup.drop_repeated_lines(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in rows} == plain_line_dedup(dict(enumerate(texts)))
    assert {r.ids for r in rows} == {"x"}
    assert line_dedup.drop_repeated_lines(documents(spark, [])).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_line_dedup_of_a_whole_table(spark, name):
    source = {r.doc_id: r.text for r in spark.read.parquet(f"{tables(name)}/documents.parquet").collect()}
    expected = {doc: (n, dropped, sha(text)) for doc, (n, dropped, text) in plain_line_dedup(source).items()}
    assert {r.doc_id: tuple(r[1:]) for r in line_dedup_documents(spark, tables(name)).collect()} == expected


def test_runs_merge_into_higher_levels(spark):
    runs = line_dedup.LineRuns(fanout=2)
    for doc in range(7):
        runs.add(line_dedup.keyed_lines(spark.createDataFrame([(doc, "one line of twenty characters")], "doc_id long, text string"), 20))
    assert [len(level) for level in runs.levels] == [1, 1, 1]
    merged = runs._merged([run for level in runs.levels for run in level]).collect()
    assert [(r.n_docs, r.last_doc) for r in merged] == [(7, 6)]


def test_leaks_survive_substitutions_and_clean_texts_stay(spark):
    item = [f"word{i}" for i in range(30)]
    changed = [w if i % 6 else "other" for i, w in enumerate(item)]
    filler = [f"filler{i}" for i in range(200)]
    texts = [
        None, "", " ".join(item), " ".join(filler + [w.upper() for w in changed] + filler), " ".join(filler), " ".join(item[:7]),
        " ".join(reversed(item)), " ".join(filler * 50 + item[10:]), " ".join(item),
    ]
    benchmark = spark.createDataFrame(
        [(7, " ".join(item), 1), (8, None, 1), (9, "", 1), (None, "too short", 1), (10, "filler1 filler2", 1)], "item_id int, text string, doc_id int"
    )
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(2, 7), (3, 7), (7, 7), (8, 7)}
    place = next(r for r in found if r.doc_id == 3)
    assert 200 <= place.first_word <= 201 and place.end_word == 230
    clean = decontamination.without_leaks(documents(spark, texts), benchmark)
    assert {r.doc_id for r in clean.collect()} == {0, 1, 4, 5, 6} and clean.columns[1:] == ["text", "batch", "ids", "n_lines"]
    assert decontamination.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0
