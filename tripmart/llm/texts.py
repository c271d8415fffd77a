"""Text batches stored as a contiguous UTF-8 byte array, with spans for their words and lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmart.llm.arrays import (
    binary_array,
    binary_values,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
    segment_sums,
    struct_array,
)
from tripmart.llm.hashing import span_hashes

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\v\f\r"

# Bytes of text a task processes at a time, so its arrays stay small enough for the CPU cache.
SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class Spans:
    """Half-open ranges within a batch. Text ``i`` has spans ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_runs(cls, mask: np.ndarray, offsets: np.ndarray) -> Spans:
        """Find the maximal runs of true values in ``mask``, split at sequence boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return cls(
            starts,
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    def to_arrow(self, text_offsets: np.ndarray) -> pa.Array:
        """Return a list of (``start``, ``end``) structs per text, relative to that text's offset."""
        base_offsets = text_offsets[segment_ids(self.offsets)]
        spans = struct_array(
            start=self.starts - base_offsets, end=self.ends - base_offsets
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), spans)


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Create a view of a string or binary column, treating nulls as empty."""
        return cls(*binary_values(column, np.uint8))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        return binary_array(self.data, self.offsets)

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a mask of the bytes that appear in ``byte_values``."""
        lookup_table = bytes(value in byte_values for value in range(256))
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return Spans.of_runs(~self.among(WHITE_SPACE), self.offsets)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        return span_hashes(self.data, spans.starts, spans.ends)

    def keeping(self, mask: np.ndarray) -> Texts:
        """Return the texts filtered to the bytes selected by ``mask``."""
        return Texts(
            self.data[mask], lengths_to_offsets(segment_sums(mask, self.offsets))
        )

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Decode the texts, which must be valid UTF-8, into code points and per-text offsets."""
        code_points = np.frombuffer(
            self.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        return code_points, lengths_to_offsets(
            segment_sums(self.data & 0xC0 != 0x80, self.offsets)
        )


def slices(column: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with about ``target_bytes`` of text each, never splitting a text."""
    starts = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())[:-1]
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(starts // target_bytes).tolist())
    )
