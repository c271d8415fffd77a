"""Range partitioning by id, so a small batch reads only the partitions it affects.

With sequential ids, recent activity is concentrated in a few ranges. Range numbers wrap around,
which bounds the partition count however large the ids grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit, pmod, shiftright, zeroifnull

RANGE_BITS = 20
NUM_RANGES = 256

_SEPARATOR = "@"


def id_range(id_column: str) -> Column:
    """Return the range number for an integer id."""
    return pmod(shiftright(zeroifnull(id_column), RANGE_BITS), lit(NUM_RANGES))


def range_partition_name(name: str, id_column: str) -> Column:
    """Build each row's partition name as ``<name>@<range number>``."""
    return concat_ws(_SEPARATOR, lit(name), id_range(id_column))


def whole_part(name: str) -> str:
    """Strip the range suffix from a partition name."""
    return name.partition(_SEPARATOR)[0]


def prune_partitions(
    partition_names: list[str], df: DataFrame, id_column: str
) -> list[str]:
    """Return the partitions that may contain ids in ``df``, including any without a range."""
    if len({name.partition(_SEPARATOR)[2] for name in partition_names}) <= 1:
        return partition_names
    affected_ranges = {
        str(range_number)
        for (range_number,) in df.select(id_range(id_column)).distinct().collect()
    }
    return [
        name
        for name in partition_names
        if name.partition(_SEPARATOR)[2] in {"", *affected_ranges}
    ]
