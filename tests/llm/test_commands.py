"""Tests for running and chaining the corpus CLI commands. All texts and addresses are synthetic."""

import os

import pytest

from tests.llm.corpora import generate_text
from tests.support import create_df, to_sorted_tuples
from tripmart.llm.cli import main
from tripmart.llm.token_files import read_token_documents

DOCUMENT_SCHEMA = "doc_id long, text string"
CLEAN_DOCS = [(n, generate_text(n, 60)) for n in range(6)]


@pytest.fixture
def stored(spark, tmp_path_factory):
    def write_input(schema, rows):
        path = str(tmp_path_factory.mktemp("input") / "rows")
        create_df(spark, schema, rows).write.parquet(path)
        return path

    return write_input


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, input_path, *options):
        main([command, input_path, str(tmp_path / command), *options], spark)
        return str(tmp_path / command)

    return run_command


def test_cleaning_commands_can_be_chained(spark, stored, run):
    benchmark_item = generate_text(50, 30)
    clean_text = generate_text(51, 40)
    dirty_docs = [
        (10, "short"),
        (11, CLEAN_DOCS[0][1]),
        (12, benchmark_item),
        (13, f"{clean_text} jo@mail.example"),
    ]
    path = stored(DOCUMENT_SCHEMA, CLEAN_DOCS + dirty_docs)
    path = run(
        "filter-quality", path, "--labels", stored("doc_id long, quality int", [])
    )
    path = run("drop-copies", path)
    benchmark_path = stored("item_id long, text string", [(1, benchmark_item)])
    path = run("redact", run("decontaminate", path, "--benchmark", benchmark_path))
    assert to_sorted_tuples(spark.read.parquet(path)) == [
        *CLEAN_DOCS,
        (13, f"{clean_text} [EMAIL]"),
    ]


@pytest.mark.parametrize("command", ["cut-passages", "cut-bytes"])
def test_removes_later_occurrence_of_duplicate_text(spark, stored, run, command):
    deduped_df = spark.read.parquet(
        run(command, stored(DOCUMENT_SCHEMA, [*CLEAN_DOCS, (9, CLEAN_DOCS[0][1])]))
    )
    assert to_sorted_tuples(deduped_df.select("doc_id", "text")) == [
        *CLEAN_DOCS,
        (9, ""),
    ]


def test_token_files_and_packed_sequences_contain_same_token_ids(spark, stored, run):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    args = (
        stored(DOCUMENT_SCHEMA, CLEAN_DOCS),
        "--tokenizer",
        tokenizer_path,
        "--end-id",
        "1",
        "--length",
        "64",
    )
    encoded = read_token_documents(spark, run("encode", *args)).collect()
    sequences = spark.read.parquet(run("pack", *args)).collect()
    packed_tokens = [
        token for row in sequences for token in row.input_ids[: sum(row.lengths)]
    ]
    assert sorted(packed_tokens) == sorted(
        token for row in encoded for token in row.ids
    )


def test_assigns_every_document_to_a_shard(spark, stored, run):
    sharded_rows = spark.read.parquet(
        run("shard", stored(DOCUMENT_SCHEMA, CLEAN_DOCS), "--shards", "2")
    ).collect()
    assert sorted(row.doc_id for row in sharded_rows) == list(range(6))
    assert {row.shard for row in sharded_rows} == {0, 1}


def test_formats_chats_and_does_not_overwrite_output(spark, stored, run):
    turns_path = stored(
        "conv_id long, turn long, role string, text string", [(1, 0, "user", "Hi")]
    )
    output_path = run("format-chats", turns_path)
    with pytest.raises(SystemExit, match="exists already"):
        run("format-chats", turns_path)
    assert to_sorted_tuples(spark.read.parquet(output_path).select("formatted")) == [
        ("<s><|user|>\nHi</s>\n",)
    ]
