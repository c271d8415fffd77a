"""DuckDB SQL fragments shared by the cross-checks of all packages.

Each package has a ``crosscheck_sql`` module with reference implementations of its queries, written
in simple SQL over the input tables and not optimized for scale. The tests compare the results.
"""

from __future__ import annotations

IN_CALENDAR = "BETWEEN DATE '2010-01-01' AND DATE '2025-01-11'"


def day(text: str) -> str:
    """Return SQL that parses a yyyy-MM-dd string as a date, or null if invalid."""
    return (
        f"(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND {text} >= '0001' THEN TRY_CAST({text} AS DATE) END)"
    )


def month(date_expr: str) -> str:
    """Return SQL that truncates a date to the first day of its month."""
    return f"CAST(date_trunc('month', {date_expr}) AS DATE)"


def normalized_text(text: str) -> str:
    """Return SQL that lowercases a string and trims leading and trailing spaces."""
    return f"lower(trim({text}, ' '))"


def minutes(text: str) -> str:
    """Return SQL that parses a duration ("2h 05m" or "125 min") to minutes, or null if invalid."""

    def extract_int(pattern: str, group: int) -> str:
        return f"TRY_CAST(regexp_extract({text}, '^{pattern}$', {group}) AS INT)"

    hours_pattern = "([0-9]{1,4})h ([0-9]{1,4})m"
    minutes_pattern = "([0-9]{1,4}) min"
    total_minutes = (
        f"60 * {extract_int(hours_pattern, 1)} + {extract_int(hours_pattern, 2)}"
    )
    return f"coalesce({total_minutes}, {extract_int(minutes_pattern, 1)})"


def total(expr: str, condition: str = "true") -> str:
    """Return SQL for an integer sum, defaulting to 0 if there are no values."""
    return f"CAST(coalesce(sum({expr}) FILTER ({condition}), 0) AS BIGINT)"


def rounded_mean(expr: str) -> str:
    """Return SQL for the mean, defaulting to 0 if there are no values.

    Uses integer arithmetic to round to two decimals, with ties rounded away from zero.
    """
    value_sum = f"sum({expr})"
    value_count = f"count({expr})"
    cents = f"sign({value_sum}) * ((200 * abs({value_sum}) + {value_count}) // (2 * {value_count}))"
    return f"coalesce(CAST({cents} AS DOUBLE) / 100, 0)"


def union_all(queries) -> str:
    """Combine the queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


FLIGHTS = f"(SELECT * REPLACE ({day('departure_date')} AS departure_date) FROM flight_bookings)"

STAYS = f"""(
    SELECT * REPLACE (
        {day("check_in_date")} AS check_in_date, {day("check_out_date")} AS check_out_date
    )
    FROM hotel_bookings
)"""

UNIQUE_FLIGHTS = f"(SELECT DISTINCT * FROM {FLIGHTS})"
UNIQUE_STAYS = f"(SELECT DISTINCT * FROM {STAYS})"


def _union_bookings(flights: str, stays: str) -> str:
    return f"""(
        SELECT 'flight' AS kind, trip_id, customer_id, departure_date AS day, price FROM {flights}
        UNION ALL
        SELECT 'hotel', trip_id, customer_id, check_in_date, price FROM {stays}
    )"""


BOOKINGS = _union_bookings(FLIGHTS, STAYS)
UNIQUE_BOOKINGS = _union_bookings(UNIQUE_FLIGHTS, UNIQUE_STAYS)

LATEST_CHANGES = """(
    SELECT * FROM flight_changes
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, flight_number, seat_number ORDER BY changed_at DESC, change_id DESC
    ) = 1
)"""


def _versions_sql(extracts_table: str, key: str, *tracked_cols: str) -> str:
    changed = " OR ".join(
        f"{col} IS DISTINCT FROM lag({col}) OVER by_date" for col in tracked_cols
    )
    return f"""(
        SELECT *, lead(extract_date) OVER (PARTITION BY {key} ORDER BY extract_date) AS next_date
        FROM (
            SELECT * FROM (SELECT DISTINCT * FROM {extracts_table})
            WINDOW by_date AS (PARTITION BY {key} ORDER BY extract_date)
            QUALIFY row_number() OVER by_date = 1 OR {changed}
        )
    )"""


CUSTOMER_VERSIONS = _versions_sql(
    "customer_extracts", "customer_id", "customer_country"
)
HOTEL_VERSIONS = _versions_sql(
    "hotel_extracts", "hotel_id", "city", "country", "hotel_score"
)
