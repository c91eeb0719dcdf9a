"""What most scoring jobs share: the tables, the saved models and scored texts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalog.functions.text import normalize_message
from anomalog.operators.scoring import fits_broadcast, scored_texts, with_text_scores
from anomalog.operators.text_encoder import TextEncoder, load_encoder
from anomalog.session import ship_package
from anomalog.sources.logs import read_log_records
from anomalog.sources.models import (
    SavedModel,
    active_model_id,
    load_models,
    read_registry,
    read_weights,
)
from anomalog.sources.tables import ENCODER_VOCAB_TABLE, ENCODER_WEIGHTS_TABLE, MESSAGE_VECTORS_TABLE, read_table


class ScoringContext:
    """Tables under one folder, plus models loaded on first use."""

    def __init__(self, spark: SparkSession, root: str):
        ship_package(spark)
        self.spark = spark
        self.root = root

    @cached_property
    def logs(self) -> DataFrame:
        return read_log_records(self.spark, self.root)

    @cached_property
    def registry(self) -> DataFrame:
        return read_registry(self.spark, self.root)

    @cached_property
    def weights(self) -> DataFrame:
        return read_weights(self.spark, self.root)

    @cached_property
    def vectors(self) -> DataFrame:
        return read_table(self.spark, self.root, MESSAGE_VECTORS_TABLE)

    @cached_property
    def encoder(self) -> TextEncoder:
        """The transformer that embeds texts without a cached vector."""
        tables = (read_table(self.spark, self.root, name) for name in (ENCODER_VOCAB_TABLE, ENCODER_WEIGHTS_TABLE))
        return load_encoder(*tables)

    @cached_property
    def models(self) -> dict[int, SavedModel]:
        return load_models(self.registry, self.weights)

    @cached_property
    def active_id(self) -> int:
        return active_model_id(self.registry)

    @cached_property
    def active(self) -> SavedModel:
        return load_models(self.registry, self.weights, [self.active_id])[self.active_id]

    @property
    def threshold(self) -> float:
        t = self.active.threshold
        if t is None:
            raise ValueError(f"model {self.active_id} has no readable threshold")
        return t

    @cached_property
    def active_lookup(self) -> DataFrame:
        """``text, text_id, model_id, recon_error`` under the active model."""
        return scored_texts(self.vectors, {self.active_id: self.active})

    @cached_property
    def all_models_lookup(self) -> DataFrame:
        """``text, text_id, model_id, recon_error`` under every saved model."""
        return scored_texts(self.vectors, self.models)

    @cached_property
    def lookup_fits_broadcast(self) -> bool:
        """Whether scored texts of every model measure small enough to broadcast."""
        return fits_broadcast(self.vectors, self.registry.count())

    def small(self, df: DataFrame) -> DataFrame:
        """``df`` (derived from the scored texts) hinted for broadcast when measured small."""
        return F.broadcast(df) if self.lookup_fits_broadcast else df

    def score_rows(self, rows: DataFrame, text_col: str = "norm", how: str = "left") -> DataFrame:
        """Attach the active model's ``text_id`` and ``recon_error`` by text."""
        return with_text_scores(rows, text_col, self.active_lookup, how, broadcast=self.lookup_fits_broadcast)

    def normalised(self, columns: list[str] | None = None) -> DataFrame:
        """Log rows (copies included) plus the masked message in ``norm``."""
        logs = self.logs if columns is None else self.logs.select(*columns)
        return logs.withColumn("norm", normalize_message(F.col("message")))
