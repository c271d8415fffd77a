"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns,
regardless of their names. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tripmart.llm.decontamination import drop_contaminated
from tripmart.llm.pii import redact_pii
from tripmart.llm.quality import filter_by_quality, train_quality_model
from tripmart.llm.queries import packed_pieces
from tripmart.llm.simhash import drop_near_duplicates
from tripmart.llm.tables import read_corpus_table
from tripmart.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the quality rules and a model trained on the labelled documents in ``sf_dir``.

    Null and empty texts are dropped. Duplicate rows and null ids get no special handling.
    """
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    model = train_quality_model(
        training_docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return filter_by_quality(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster.

    Identical rows are deduplicated, texts without words form one cluster, and rows with a null id
    are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark item. Null texts, null ids and duplicates may remain."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and update ``n_chars``. No rows are dropped."""
    redacted = redact_pii(docs)
    if "n_chars" not in docs.columns:
        return redacted
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", coalesce(n_chars, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return one row per packed piece.

    A null text is encoded as just the end-of-text token. Duplicate rows are packed separately.
    """
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
