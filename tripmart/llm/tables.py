"""Load corpus tables, stored as ``<folder>/<table>.parquet``, and their tokenizer vocabularies."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.encoding import Encoder


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def word_encoder(vocabularies: str | None = None) -> Encoder:
    """Load the encoder for stored token files. ``vocabularies`` defaults to ``$TOKENIZER_DIR``."""
    return Encoder.from_file(
        _vocabulary_path(vocabularies, "word_bpe_49k.json"), end_id=2
    )


def byte_encoder(vocabularies: str | None = None) -> Encoder:
    """Load the encoder for packed sequences. ``vocabularies`` defaults to ``$TOKENIZER_DIR``."""
    return Encoder.from_file(
        _vocabulary_path(vocabularies, "byte_bpe_50k.json"), end_id=1
    )


def _vocabulary_path(folder: str | None, filename: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
