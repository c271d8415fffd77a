"""CLI with one subcommand per corpus operator, each reading Parquet and writing to a new folder.

The cleaning commands write ``doc_id`` and ``text``, so they can be chained. If the output path
already exists, the command fails before any processing starts.
"""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from tripmart.llm.chat import format_conversations, format_reply_trees
from tripmart.llm.decontamination import drop_contaminated
from tripmart.llm.encoding import Encoder
from tripmart.llm.packing import assemble_sequences, pack_documents
from tripmart.llm.pii import MIN_SCORE, redact_pii
from tripmart.llm.quality import KEEP_THRESHOLD, filter_by_quality, train_quality_model
from tripmart.llm.sharding import link_exact_duplicates, shard_documents
from tripmart.llm.simhash import drop_near_duplicates
from tripmart.llm.substring_dedup import remove_repeated_passages
from tripmart.llm.suffix_dedup import remove_repeated_bytes
from tripmart.llm.token_files import write_token_files
from tripmart.session import build_session
from tripmart.storage.files import SharedPath

# A command returns the DataFrame to write, or None if it writes its own output.
Command = Callable[[DataFrame, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    spark = spark or build_session(options.master)
    if SharedPath(spark, options.output).exists():
        raise SystemExit(f"{options.output} exists already")
    result = options.command(spark.read.parquet(options.input), options)
    if result is not None:
        result.write.parquet(options.output)


def _filter_quality(documents: DataFrame, options: Namespace) -> DataFrame:
    """Filter documents using quality rules and a model trained on labelled documents."""
    model = train_quality_model(
        documents, documents.sparkSession.read.parquet(options.labels)
    )
    return filter_by_quality(documents, model, options.threshold)


def _deduplicate_documents(documents: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return drop_near_duplicates(documents, options.shingle_words, options.radius)


def _deduplicate_passages(documents: DataFrame, options: Namespace) -> DataFrame:
    """Remove word sequences that also occur earlier in the corpus."""
    return remove_repeated_passages(documents, options.words)


def _deduplicate_bytes(documents: DataFrame, options: Namespace) -> DataFrame:
    """Remove byte sequences that also occur earlier; partial UTF-8 characters become U+FFFD."""
    deduplicated = remove_repeated_bytes(documents, options.bytes)
    return deduplicated.withColumn(
        "text", make_valid_utf8(col("kept").cast("string"))
    ).drop("kept")


def _decontaminate(documents: DataFrame, options: Namespace) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        documents, documents.sparkSession.read.parquet(options.benchmark)
    )


def _redact(documents: DataFrame, options: Namespace) -> DataFrame:
    """Replace PII with its entity type."""
    return redact_pii(documents, options.min_score)


def _shard(documents: DataFrame, options: Namespace) -> DataFrame:
    """Assign each document a shard and a slot, keeping linked documents together."""
    reader = documents.sparkSession.read
    links = (
        reader.parquet(options.links)
        if options.links
        else link_exact_duplicates(documents)
    )
    return shard_documents(documents, links, options.shards)


def _encode(documents: DataFrame, options: Namespace) -> None:
    """Write the documents' token ids as Arrow stream files."""
    encoder = Encoder.from_file(options.tokenizer, options.end_id)
    write_token_files(documents, options.output, encoder, options.length)


def _pack(documents: DataFrame, options: Namespace) -> DataFrame:
    """Pack the documents' token ids into padded training sequences."""
    encoder = Encoder.from_file(options.tokenizer, options.end_id)
    chunks = pack_documents(documents, encoder, options.length)
    return assemble_sequences(chunks, encoder, options.length, options.pad_id)


def _format_chats(rows: DataFrame, options: Namespace) -> DataFrame:
    """Format conversations from reply trees, or from numbered turns if there is no parent_id."""
    if "parent_id" in rows.columns:
        return format_reply_trees(rows, options.branches, options.max_turns)
    return format_conversations(rows, options.max_turns)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tripmart.llm", description="Prepare training data on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Command, **defaults: float) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument("input", help="a Parquet file or folder")
        subparser.add_argument("output", help="a new folder")
        for option, value in defaults.items():
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag, type=type(value), default=value, help=f"by default {value}"
            )
        return subparser

    quality_parser = add_command(
        "filter-quality", _filter_quality, threshold=KEEP_THRESHOLD
    )
    quality_parser.add_argument(
        "--labels", required=True, help="table of doc_id and quality, 0 or 1"
    )
    add_command("drop-copies", _deduplicate_documents, shingle_words=3, radius=2)
    add_command("cut-passages", _deduplicate_passages, words=20)
    add_command("cut-bytes", _deduplicate_bytes, bytes=100)
    decontaminate_parser = add_command("decontaminate", _decontaminate)
    decontaminate_parser.add_argument(
        "--benchmark", required=True, help="table of item_id and text"
    )
    add_command("redact", _redact, min_score=MIN_SCORE)
    shard_parser = add_command("shard", _shard, shards=24)
    shard_parser.add_argument(
        "--links", help="table of src and dst; by default equal texts are linked"
    )

    encode_parser = add_command("encode", _encode, length=2048)
    for subparser in (encode_parser, add_command("pack", _pack, length=2048, pad_id=0)):
        subparser.add_argument(
            "--tokenizer", required=True, help="a local vocabulary file"
        )
        subparser.add_argument(
            "--end-id", type=int, required=True, help="closes each document"
        )

    chats_parser = add_command("format-chats", _format_chats, branches=1)
    chats_parser.add_argument(
        "--max-turns", type=int, help="longer conversations go on in further rows"
    )
    return parser
