"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit, md5

# Separator and null placeholder for the hash input. Changing either invalidates stored keys.
KEY_SEPARATOR = "-"
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str | Column) -> Column:
    """Return the hex MD5 hash of the natural key columns.

    The hash depends only on the key values, so it is stable across rebuilds and executors don't
    need a shared sequence.
    """
    key_cols = [
        F.col(column) if isinstance(column, str) else column for column in columns
    ]
    key_strings = [
        coalesce(col.cast("string"), lit(NULL_KEY_PLACEHOLDER)) for col in key_cols
    ]
    return md5(concat_ws(KEY_SEPARATOR, *key_strings))
