"""The corpus operators applied to whole tables, one job for each.

Every job takes a session and the folder that holds the tables and returns a
DataFrame. Texts are condensed to digests so that results stay small.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalog.llm import bpe, decontamination, html_text, line_dedup, near_dedup, pii, quality_rules, secrets, toxicity, url_filter, word_bpe
from anomalog.sources.tables import table_path


# Rules for the sites of the pages table.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the byte-level BPE vocabulary and decode it again.

    Digests of the ids and of the decoded text show whether two corpora, or
    two versions of the vocabulary, agree. The vocabulary lies in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = bpe.encode_documents(_table(spark, tables_dir, "documents"), vocabulary)
    return bpe.decode_documents(ids, vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def word_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document by the table of token ranks and decode it again.

    The rank file lies in the folder that the environment variable
    TOKENIZER_DIR names. Digests take the place of ids and bytes.
    """
    ranks = word_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = word_bpe.encode_by_words(_table(spark, tables_dir, "documents"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(word_bpe.decoded_bytes(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def line_dedup_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that at least three of them hold, as counts and a digest."""
    kept = line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage's place."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and failed rules of every document, and whether the current policy keeps it."""
    ledger = quality_rules.rule_ledger(_table(spark, tables_dir, "documents"))
    base_failed = quality_rules.fails("base")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~quality_rules.fails("v1")).alias("kept"), "failed_rules",
    )


def _span_text(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, and all spans."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secrets.KNOWN_FORMS),
        F.sha2(_span_text(known), 256).alias("base_sha256"),
        _span_text(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), SITE_RULES)


def _held_out() -> Column:
    """A fifth of the documents, on which no model is fitted."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """The model fitted on four fifths of the labelled documents."""
    labels = _table(spark, tables_dir, "labels").where(~_held_out())
    return toxicity.fit(_table(spark, tables_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on four fifths of the labelled ones."""
    scored = toxicity.score(_table(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, and whether it is the one to keep."""
    found = near_dedup.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return html_text.extract_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts of the fixed patterns, and all spans."""
    docs = _table(spark, tables_dir, "documents")
    found = pii.find_personal_data(docs, pii.fit(docs))
    known = F.filter("spans", lambda s: ~s["added"])
    count = lambda kind: F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(_span_text(known), 256).alias("base_sha256"),
        _span_text(F.col("spans")).alias("spans"),
    )
