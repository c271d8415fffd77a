"""Minimal sparse matrix operations for the text models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tripmart.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    run_offsets,
    segment_sums,
)

# Dense rows gathered per step of a matrix product, sized to fit in the CPU cache.
TILE = 1024
# Entries processed per chunk of a matrix-vector product, to bound working memory.
BAND = 1 << 19


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix with ``width`` columns. Row ``i`` holds entries ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def counting(
        cls, columns: np.ndarray, offsets: np.ndarray, bits: int
    ) -> SparseRows:
        """Build a count matrix from sequences of column indices below ``2 ** bits``."""
        index_dtype = np.uint32 if len(offsets) << bits <= 1 << 32 else np.uint64
        row_starts = np.arange(len(offsets), dtype=index_dtype) << bits
        flat_indices = np.repeat(row_starts[:-1], np.diff(offsets)) | columns.astype(
            index_dtype
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        row_offsets = np.searchsorted(flat_indices, row_starts)
        column_indices = (flat_indices & (1 << bits) - 1).astype(np.int32)
        return cls(row_offsets, column_indices, counts.astype(np.float32), 1 << bits)

    @classmethod
    def stacked(cls, matrices: list[SparseRows]) -> SparseRows:
        """Stack one or more matrices vertically."""
        offsets = lengths_to_offsets(
            np.concatenate([np.diff(matrix.offsets) for matrix in matrices])
        )
        columns = np.concatenate([matrix.columns for matrix in matrices])
        values = np.concatenate([matrix.values for matrix in matrices])
        return cls(offsets, columns, values, matrices[0].width)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def norms(self) -> np.ndarray:
        """Return the L2 norm of each row."""
        return np.sqrt(segment_sums(np.square(self.values), self.offsets, np.float32))

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a vector."""
        product = np.zeros(len(self))
        for rows, chunk in self._bands():
            product[rows] = segment_sums(
                vector[chunk.columns] * chunk.values, chunk.offsets, float
            )
        return product

    def weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the rows."""
        total = np.zeros(self.width)
        for rows, chunk in self._bands():
            weighted_values = (
                np.repeat(weights[rows], np.diff(chunk.offsets)) * chunk.values
            )
            total += np.bincount(chunk.columns, weighted_values, self.width)
        return total

    def transposed(self) -> SparseRows:
        """Return the transpose."""
        order = np.argsort(self.columns)
        offsets = lengths_to_offsets(np.bincount(self.columns, minlength=self.width))
        rows = segment_ids(self.offsets).astype(np.int32)
        return SparseRows(offsets, rows[order], self.values[order], len(self))

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows with the same number of entries."""
        counts = np.diff(self.offsets)
        order = np.argsort(counts)
        product = np.zeros((len(self), dense.shape[1]), dense.dtype)
        for start, end in pairwise(
            run_offsets(counts[order], np.cumsum(counts[order]) // TILE)
        ):
            rows = order[start:end]
            entries = self.offsets[rows, None] + np.arange(counts[rows[0]])
            dense_rows = dense.take(self.columns[entries], axis=0)
            product[rows] = np.vecmat(self.values[entries], dense_rows)
        return product

    def _bands(self) -> Iterator[tuple[slice, SparseRows]]:
        for start, end in pairwise(run_offsets(self.offsets[:-1] // BAND)):
            offsets = self.offsets[start : end + 1]
            entries = slice(offsets[0], offsets[-1])
            columns = self.columns[entries]
            values = self.values[entries]
            yield slice(start, end), SparseRows(
                offsets - offsets[0], columns, values, self.width
            )
