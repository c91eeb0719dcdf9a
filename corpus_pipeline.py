"""From raw documents to token ids, in five stages.

Each stage takes a session, the documents that its predecessor kept, and the
folder of tables, and returns the documents it keeps. ``run`` writes every
stage's result to the cluster's shared folder and reads it back, so a lost
executor never sets the pipeline back by more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalog.llm import bpe, decontamination, line_dedup, near_dedup, toxicity
from anomalog.llm.queries import toxicity_model
from anomalog.llm.storage import written
from anomalog.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    return toxicity.without_toxic(docs, toxicity_model(spark, tables_dir)).select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that many of them repeat."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.first_of_each_group(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return decontamination.without_leaks(docs, benchmark).select(docs.columns)


def to_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, n_tokens and ids (packed 32-bit integers), and the text that the ids decode to."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    decoded = bpe.decode_documents(bpe.encode_documents(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", to_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
