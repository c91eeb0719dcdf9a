"""The table-driven text encoder against plain versions of its steps."""

import math
from dataclasses import replace

import numpy as np
import pytest

from anomalog.operators import text_encoder
from anomalog.operators.text_encoder import embed, gelu, load_encoder, tokenize
from anomalog.sources.tables import ENCODER_VOCAB_TABLE, ENCODER_WEIGHTS_TABLE, read_table
from table_folders import data_dir

TEXTS = [
    "", " ", "info ServiceA 28.0 [USER] logged in from [IP]", "Timeout!!  timeout\ttime-out", "応答がタイムアウト", "ошибка zzqqzz",
    "x" * 101, "word " * 500, "a\x00b​c", "[SEP]", None,
]


@pytest.fixture(scope="module")
def encoder(spark):
    folder = data_dir("sf0.001")
    return load_encoder(read_table(spark, folder, ENCODER_VOCAB_TABLE), read_table(spark, folder, ENCODER_WEIGHTS_TABLE))


def longest_pieces(word, vocabulary):
    """Search the whole vocabulary for the longest piece that fits, again and again."""
    pieces, front = [], ""
    while word:
        fits = [p for p in vocabulary if p.startswith(front) and (front or not p.startswith("##")) and word.startswith(p[len(front) :])]
        if not fits:
            return ["[UNK]"]
        pieces.append(max(fits, key=len))
        word, front = word[len(pieces[-1]) - len(front) :], "##"
    return pieces


def test_pieces_equal_a_search_of_the_whole_vocabulary(encoder):
    names = {i: piece for piece, i in encoder.ids.items()}
    words = ["timeout", "servicea", "12345", "handlers", "zzqq", "connection", "the", "応", "1", "öl", "タイム", "debugging"]
    found = [[names[i] for i in encoder.word_ids(word)] for word in words]
    assert found == [longest_pieces(word, encoder.ids) for word in words]
    assert ["[UNK]"] in found and any(len(pieces) > 1 for pieces in found)


def plain_vector(encoder, ids):
    """The encoder's formula for one text, token by token and head by head."""
    def norm(x, part):
        return (x - x.mean()) / math.sqrt(x.var() + 1e-12) * part["weight"] + part["bias"]

    def dense(x, part):
        return part["weight"] @ x + part["bias"]

    x = [norm(encoder.vectors[t] + encoder.layers[0]["position"]["weight"][i], encoder.layers[0]["norm"]) for i, t in enumerate(ids)]
    for number in (1, 2):
        layer, out = encoder.layers[number], []
        q, k, v = ([dense(t, layer[part]) for t in x] for part in ("query", "key", "value"))
        for i, token in enumerate(x):
            read = []
            for head in range(4):
                own = slice(16 * head, 16 * head + 16)
                weight = np.array([math.exp(q[i][own] @ k[j][own] / 4) for j in range(len(x))])
                read.append(sum(w * v[j][own] for j, w in enumerate(weight / weight.sum())))
            token = norm(token + dense(np.concatenate(read), layer["attention_out"]), layer["attention_norm"])
            inner = np.array([y * 0.5 * (1 + math.erf(y / math.sqrt(2))) for y in dense(token, layer["ffn_in"])])
            out.append(norm(token + dense(inner, layer["ffn_out"]), layer["ffn_norm"]))
        x = out
    return np.mean(x, axis=0)


def test_vectors_and_tokens(spark, encoder):
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "k long, text string, piece string").repartition(3)
    tokens = {r.k: r for r in tokenize(rows, encoder).collect()}
    vectors = {r.k: r.vec for r in embed(rows, encoder).collect()}
    names = {i: piece for piece, i in encoder.ids.items()}
    for k, row in tokens.items():
        ids = row.input_ids[: row.n_tokens]
        assert names[ids[0]] == "[CLS]" and names[ids[-1]] == "[SEP]" and row.n_tokens <= 128
        assert len(row.input_ids) % 8 == 0 and row.attention_mask == [int(i < row.n_tokens) for i in range(len(row.input_ids))]
        assert np.allclose(vectors[k], plain_vector(encoder, ids), atol=1e-6)
    assert tokens[0].n_tokens == tokens[1].n_tokens == tokens[10].n_tokens == 2 and tokens[7].n_tokens == 128
    assert [names[i] for i in tokens[6].input_ids[:3]] == ["[CLS]", "[UNK]", "[SEP]"]


def test_gelu():
    x = np.linspace(-12, 12, 999)
    assert np.allclose(gelu(x), [y * 0.5 * math.erfc(-y / math.sqrt(2)) for y in x], atol=1e-8)


def test_a_layer_works_on_one_small_matrix(encoder, monkeypatch):
    """Many texts of one length are cut into matrices that fit the processor's cache."""
    seen = []
    monkeypatch.setattr(text_encoder, "gelu", lambda x: seen.append(x.shape) or gelu(x))
    vectors = encoder.embed(["a b c"] * 20_000)
    assert all(len(shape) == 2 and shape[0] * shape[1] <= 300_000 for shape in seen)
    assert np.allclose(vectors, encoder.embed(["a b c"]))


def test_texts_are_computed_in_single_precision(encoder, monkeypatch):
    """As their vectors are kept; no step falls back to double precision."""
    seen = []
    monkeypatch.setattr(text_encoder, "gelu", lambda x: seen.append(x.dtype) or gelu(x))
    assert encoder.embed(["a b c", "timeout"]).dtype == np.float32 and set(seen) == {np.dtype(np.float32)}


def test_parts_between_spaces_are_cut_once(encoder):
    encoder.known.clear()
    words = ["service", "=", "servicel"] * 2 + ["step", "-", "2"]
    ids = [encoder.ids["[CLS]"], *(i for word in words for i in encoder.word_ids(word)), encoder.ids["[SEP]"]]
    assert encoder.token_ids("SERVICE=ServiceL\u2003service=servicel step-2\x0b") == ids
    assert set(encoder.known) == {"service=servicel", "step-2"}
    assert len(encoder.token_ids("=" * 1_000)) == len(encoder.known["=" * 1_000]) == 128


def test_large_attention_scores_stay_finite(encoder):
    layers = {n: {part: dict(params) for part, params in parts.items()} for n, parts in encoder.layers.items()}
    layers[1]["query"] = {name: values * np.float32(1e4) for name, values in layers[1]["query"].items()}
    assert np.isfinite(replace(encoder, layers=layers).embed(["a b c", "timeout"])).all()


def test_gaps_are_refused(spark, encoder):
    folder = data_dir("sf0.001")
    vocabulary, weights = (read_table(spark, folder, name) for name in (ENCODER_VOCAB_TABLE, ENCODER_WEIGHTS_TABLE))
    with pytest.raises(ValueError, match="gaps"):
        load_encoder(vocabulary, weights.where("not (part = 'query' and out_idx = 3 and in_idx = 5)"))
    with pytest.raises(ValueError, match="gaps"):
        load_encoder(vocabulary.where("piece <> '[UNK]'"), weights)
