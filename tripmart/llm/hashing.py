"""Vectorized 64-bit hashing of byte spans and word windows, deterministic across machines."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash

from tripmart.llm.arrays import doubling_steps

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)

LANE_BYTES = 8
PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(LANE_BYTES + 1)], np.uint64
)


def combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Hash each ordered pair of unsigned integers."""
    mixed = left.astype(np.uint64, copy=False) * GOLDEN_GAMMA
    mixed += right
    mixed ^= mixed >> 30
    mixed *= MIX_1
    mixed ^= mixed >> 27
    mixed *= MIX_2
    mixed ^= mixed >> 31
    return mixed


def read_lanes(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(2 * LANE_BYTES, np.uint8)])
    return np.ndarray(len(data) + LANE_BYTES, "<u8", padded, strides=(1,))


def xxh64(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return the XXH64 hash of each byte span."""
    spans = map(
        data.tobytes().__getitem__, map(slice, memoryview(starts), memoryview(ends))
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, spans, repeat(seed)), np.uint64, len(starts)
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span. Short spans, which include most words, use a vectorized fast path."""
    lanes, lengths = read_lanes(data), ends - starts
    low = lanes[starts] & PREFIX_MASKS.take(lengths, mode="clip")
    high = lanes[starts + LANE_BYTES] & PREFIX_MASKS.take(
        lengths - LANE_BYTES, mode="clip"
    )
    hashes = combine(combine(lengths, low), high)
    long_span_idx = np.flatnonzero(lengths > 2 * LANE_BYTES)
    hashes[long_span_idx] = xxh64(data, starts[long_span_idx], ends[long_span_idx])
    return hashes


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values at each position, wrapping around at the end."""
    for step in doubling_steps(width):
        values = combine(values, np.roll(values, -step))
    return values
