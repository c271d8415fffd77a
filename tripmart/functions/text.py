"""Parsing and normalization of manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    collate,
    concat_ws,
    lit,
    lower,
    nullif,
    rtrim,
    substring,
    substring_index,
    trim,
    when,
)

# Supported flight duration formats: "2h 05m" and "125 min".
HOURS_MINUTES_PATTERN = r"^[0-9]{1,4}h [0-9]{1,4}m\z"
MINUTES_PATTERN = r"^[0-9]{1,4} min\z"

TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def normalize_text(column: str) -> Column:
    """Trim and lowercase a string so that comparisons ignore case and surrounding spaces.

    The UNICODE collation keeps the case mapping independent of the JVM's locale.
    """
    return collate(lower(collate(trim(column), "UNICODE")), "UTF8_BINARY")


def duration_minutes(column: str) -> Column:
    """Parse a duration string to minutes, returning null for unsupported formats."""

    def extract_int(token_count: int, suffix: str) -> Column:
        return rtrim(substring_index(column, " ", token_count), lit(suffix)).try_cast(
            "int"
        )

    text = col(column)
    return when(
        text.rlike(HOURS_MINUTES_PATTERN),
        extract_int(1, "h") * 60 + extract_int(-1, "m"),
    ).when(text.rlike(MINUTES_PATTERN), extract_int(1, " "))


def minute_of_day(column: str) -> Column:
    """Parse an HH:mm:ss string to minutes since midnight, returning null if invalid."""
    hours, minutes = (substring(column, start, 2).try_cast("int") for start in (1, 4))
    return when(col(column).rlike(TIME_PATTERN), hours * 60 + minutes)


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, or null if none are."""
    names = [when(condition, lit(name)) for name, condition in conditions.items()]
    return nullif(concat_ws(",", *names), lit(""))


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"
