"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import documents, generate_text
from tripmart.storage.scratch import materialize

BENCHMARK_ITEM = generate_text(900, 30)
CLEAN_DOCS = [(n, generate_text(n, 80)) for n in range(20)] + [
    (20, generate_text(20, 30_000))
]
# Deliberately corrupted text and a fake email address.
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 80).replace(" ", "$$$ ")) for n in range(30, 45)
] + [(45, None), (46, "")]
PII_DOC = (70, f"{generate_text(70, 80)} jo@mail.example")
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (50, CLEAN_DOCS[1][1]),
    (51, CLEAN_DOCS[2][1].replace(" ", "  ")),
    (None, generate_text(52, 80)),
]
CONTAMINATED_DOC = (
    60,
    f"{generate_text(60, 40)} {BENCHMARK_ITEM} {generate_text(61, 40)}",
)
ROWS = [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC, PII_DOC]


def write_corpus(path, rows):
    tables = {
        "documents": (rows, {"doc_id": pa.int64(), "text": pa.string()}),
        "labels": (
            [(n, n < 30) for n in range(45)],
            {"doc_id": pa.int64(), "quality": pa.bool_()},
        ),
        "benchmark": (
            [(0, BENCHMARK_ITEM)],
            {"item_id": pa.int64(), "text": pa.string()},
        ),
    }
    for name, (table_rows, schema) in tables.items():
        table = pa.Table.from_struct_array(pa.array(table_rows, pa.struct(schema)))
        pq.write_table(table, path / f"{name}.parquet")
    return str(path)


def test_each_stage_transforms_corpus_and_preserves_clean_documents(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, ROWS)
    docs = documents(spark, ROWS).withColumn("n_chars", length("text").cast("long"))
    redacted_doc = (70, PII_DOC[1].replace("jo@mail.example", "[EMAIL]"))
    expected_by_stage = [
        [*CLEAN_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC, PII_DOC],
        [*CLEAN_DOCS, CONTAMINATED_DOC, PII_DOC],
        [*CLEAN_DOCS, PII_DOC],
        [*CLEAN_DOCS, redacted_doc],
    ]
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(cleaning_stages, expected_by_stage, strict=True):
        output_df = materialize(stage(spark, docs, corpus_dir))
        assert output_df.dtypes == docs.dtypes
        actual = map(tuple, output_df.select("doc_id", "text", "n_chars").collect())
        assert sorted(actual, key=str) == sorted(
            ((*row, len(row[1])) for row in expected), key=str
        )
        docs = output_df
    packed = (
        pack(spark, docs, corpus_dir)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
        .collect()
    )
    assert sorted(doc_id for doc_id, _, _ in packed) == [*range(21), 70]
    assert all(total == doc_tokens for _, doc_tokens, total in packed)


@pytest.mark.parametrize("rows", [[], [(1, None), (None, "")]], ids=["empty", "nulls"])
def test_corpus_without_text_produces_empty_output(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, rows)).collect() == []
