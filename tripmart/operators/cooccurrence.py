"""Co-occurrence counts for pairs of items in the same basket."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ITEMS = 1024
TILE_BASKETS = 16_384


def cooccurrences(
    baskets: DataFrame, items_col: str, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Count the ``baskets`` that contain each item pair, with ``item_a <= item_b``.

    ``items_col`` holds each basket's distinct item ids. An item paired with itself gives the number
    of baskets that contain it.

    Baskets are never exploded into pairs. With X the binary basket-by-item matrix, the counts are
    X'X: each task computes the product for its own baskets, in tiles so that memory is bounded
    regardless of the number of items, and Spark sums the non-zero entries.
    """

    # Nested so that it is pickled by value and executors don't need this package installed.
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.column(0).slice(start, TILE_BASKETS)
            for batch in batches
            for start in range(0, batch.num_rows, TILE_BASKETS)
        )
        for chunk in chunks:
            items, item_idx = np.unique(chunk.flatten().to_numpy(), return_inverse=True)
            basket_idx = np.repeat(
                np.arange(len(chunk)), chunk.value_lengths().to_numpy()
            )

            def build_tile(offset: int) -> np.ndarray:
                in_tile = (item_idx >= offset) & (item_idx < offset + tile_items)
                matrix = np.zeros(
                    (len(chunk), min(tile_items, len(items) - offset)), np.float32
                )
                matrix[basket_idx[in_tile], item_idx[in_tile] - offset] = 1
                return matrix

            for offset_a in range(0, len(items), tile_items):
                left = build_tile(offset_a)
                for offset_b in range(offset_a, len(items), tile_items):
                    is_diagonal = offset_a == offset_b
                    counts = (
                        np.triu(left.T @ left)
                        if is_diagonal
                        else left.T @ build_tile(offset_b)
                    )
                    a, b = counts.nonzero()
                    arrays = [
                        items[offset_a + a],
                        items[offset_b + b],
                        counts[a, b].astype(np.int64),
                    ]
                    yield pa.record_batch(arrays, names=["item_a", "item_b", "baskets"])

    partial_counts = baskets.select(items_col).mapInArrow(
        count_pairs, "item_a long, item_b long, baskets long"
    )
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("baskets").alias("baskets")
    )
