"""Store token ids as Arrow stream files of fixed-length sequences that data loaders can memory-map.

A folder holds ``tokens/*.arrows`` and a Parquet ``manifest``. Within a file, documents are packed
contiguously and split into rows with these columns:

- ``input_ids``: a fixed-size list of token ids. Only a file's last row is padded.
- ``attention_mask``: a fixed-size list that is false at padding positions.
- ``doc_ids`` and ``doc_ends``: the documents that end in the row, and their end offsets.

The manifest lists each ``file`` with its ``n_tokens`` and ``n_sequences`` and its global offsets
(``first_token``, ``first_sequence``). It is written last and lists only files from successful
tasks, so orphan files left by a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripmart.llm.encoding import Encoder
from tripmart.llm.tasks import Batches, select_id_and_text, ship_package
from tripmart.operators.running import with_running_totals
from tripmart.storage.files import SharedPath
from tripmart.storage.scratch import materialize

FILE_STATS_SCHEMA = "file string, first_doc_id long, n_tokens long, n_sequences long"
MANIFEST_SCHEMA = f"{FILE_STATS_SCHEMA}, first_token long, first_sequence long"
DOCUMENT_SCHEMA = "doc_id long, start long, ids array<int>"


def write_token_files(
    documents: DataFrame, folder: str, encoder: Encoder, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize all documents in ``doc_id`` order, write them to a new folder and return its manifest.

    Each task streams one range partition into one file. The shuffle moves text rather than token
    ids, and each document is tokenized once.

    Null or empty text yields only the end-of-text token, and long text is never truncated. Empty
    input gives an empty manifest. Rows with a null id are dropped and other columns are ignored.
    Rows with duplicate ids are all written, ordered by text.
    """
    if sequence_length < 1:
        raise ValueError("sequences need at least one token")
    spark = documents.sparkSession
    if (SharedPath(spark, folder) / "manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")
    tokens_dir = SharedPath(spark, folder) / "tokens"
    tokens_dir.make_folder()

    partitioned = select_id_and_text(documents).repartitionByRange("doc_id")
    write_partition = partial(
        _write_file, folder=tokens_dir.uri(), encoder=encoder, length=sequence_length
    )
    file_stats = materialize(
        partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
            write_partition, FILE_STATS_SCHEMA
        )
    )
    manifest = with_running_totals(
        file_stats, [], ["first_doc_id"], ["n_tokens", "n_sequences"]
    ).select(
        *file_stats.columns,
        (col("running_n_tokens") - col("n_tokens")).alias("first_token"),
        (col("running_n_sequences") - col("n_sequences")).alias("first_sequence"),
    )
    manifest.hint("rebalance").write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's manifest, which has one row per token file."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_documents(
    spark: SparkSession,
    folder: str,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
    schema: str = DOCUMENT_SCHEMA,
) -> DataFrame:
    """Read each stored document's ``doc_id``, global token offset (``start``) and token ``ids``.

    If given, ``transform`` maps each batch to rows of ``schema`` inside the task that reads it.
    """
    ship_package(spark)
    tokens_uri = (SharedPath(spark, folder) / "tokens").uri()

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            documents = _read_file(
                f"{tokens_uri}/{entry['file']}", entry["first_token"]
            )
            yield from map(transform, documents) if transform else documents

    manifest = read_manifest(spark, folder)
    return manifest.repartitionByRange(max(manifest.count(), 1), "file").mapInArrow(
        read_partition, schema
    )


class TokenFile:
    """Zero-copy random access to the sequences in a local memory-mapped file."""

    def __init__(self, path: str):
        self._rows = pa.ipc.open_stream(pa.memory_map(path)).read_all()

    def __len__(self) -> int:
        return len(self._rows)

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of the file."""
        ids = self._rows["input_ids"][index]
        mask = self._rows["attention_mask"][index]
        return ids.values.to_numpy(), mask.values


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(uri).scheme
    if scheme == "file":
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(
        uri.replace("s3a:", "s3:", 1) if scheme == "s3a" else uri
    )


def _write_file(
    batches: Batches, folder: str, encoder: Encoder, length: int
) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    sequences = _split_into_sequences(
        encoder.encode_batches(chain([first_batch], batches)), length
    )
    first_doc_id = first_batch["doc_id"][0].as_py()
    first_batch = next(sequences)
    file_name = f"from-{first_doc_id}-{uuid.uuid4().hex}.arrows"
    entry = {
        "file": file_name,
        "first_doc_id": first_doc_id,
        "n_tokens": 0,
        "n_sequences": 0,
    }
    file_system, path = _resolve_file_system(f"{folder}/{file_name}")
    with file_system.open_output_stream(path) as sink:
        with pa.ipc.new_stream(sink, first_batch.schema) as writer:
            for batch in chain([first_batch], sequences):
                writer.write_batch(batch)
                entry["n_tokens"] += batch["attention_mask"].flatten().true_count
                entry["n_sequences"] += len(batch)
    yield pa.RecordBatch.from_pylist([entry])


def _split_into_sequences(
    encoded_batches: Iterator[tuple[np.ndarray, ...]], length: int
) -> Batches:
    """Pack documents into fixed-length sequences, carrying leftover tokens into the next batch."""
    ids = np.zeros(0, np.uint16)
    doc_ids = np.zeros(0, np.int64)
    doc_ends = np.zeros(0, np.int64)
    for batch_doc_ids, batch_token_ids, offsets in encoded_batches:
        doc_ends = np.concatenate([doc_ends, len(ids) + offsets[1:]])
        ids = np.concatenate([ids, batch_token_ids])
        doc_ids = np.concatenate([doc_ids, batch_doc_ids])
        n_packed = len(ids) - len(ids) % length
        n_complete_docs = np.searchsorted(doc_ends, n_packed, "right")
        if n_packed:
            yield _rows(
                ids[:n_packed],
                doc_ids[:n_complete_docs],
                doc_ends[:n_complete_docs],
                length,
            )
        ids = ids[n_packed:]
        doc_ids = doc_ids[n_complete_docs:]
        doc_ends = doc_ends[n_complete_docs:] - n_packed
    if len(ids):
        yield _rows(ids, doc_ids, doc_ends, length)


def _rows(
    ids: np.ndarray, doc_ids: np.ndarray, doc_ends: np.ndarray, length: int
) -> pa.RecordBatch:
    padding = (0, -len(ids) % length)
    padded = np.pad(ids, padding)
    mask = np.pad(np.ones(len(ids), bool), padding)
    row_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded) + 1, length), "right"
    ).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
            "doc_ids": pa.ListArray.from_arrays(row_offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(
                row_offsets, (doc_ends - 1) % length + 1
            ),
        }
    )


def _read_file(uri: str, token_offset: int) -> Batches:
    file_system, path = _resolve_file_system(uri)
    ids = np.zeros(0, np.int32)
    with file_system.open_input_stream(path) as source:
        for batch in pa.ipc.open_stream(source):
            length = batch["input_ids"].type.list_size
            row_starts = batch["doc_ends"].value_parent_indices().to_numpy() * length
            offsets = np.append(
                0, len(ids) + row_starts + batch["doc_ends"].flatten().to_numpy()
            )
            unpadded = (
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            ids = np.concatenate([ids, unpadded.to_numpy()], dtype=np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": token_offset + offsets[:-1],
                    "ids": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), ids[: offsets[-1]]
                    ),
                }
            )
            ids, token_offset = ids[offsets[-1] :], token_offset + offsets[-1]
