"""Reference DuckDB SQL that the tests use to cross-check the data quality checks."""

from __future__ import annotations

from tripmart.functions.crosscheck_sql import (
    BOOKINGS,
    CUSTOMER_VERSIONS,
    LATEST_CHANGES,
    FLIGHTS,
    HOTEL_VERSIONS,
    IN_CALENDAR,
    STAYS,
    UNIQUE_STAYS,
    day,
    normalized_text,
    minutes,
    total,
    union_all,
)
from tripmart.plans.crosscheck_sql import MODELS
from tripmart.plans.snapshots import CUSTOMER_SNAPSHOT, HOTEL_SNAPSHOT
from tripmart.quality.checks import DataTest
from tripmart.quality.model_tests import MODEL_TESTS
from tripmart.sources.crosscheck_sql import (
    DOUBLE_PATTERN,
    csv_round_trip_sql,
    parsed_records_sql,
    valid_records_sql,
)
from tripmart.sources.csv_records import LANDED_FILES
from tripmart.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS, SOURCE_SCHEMAS, TEXT

_SOURCE_COLUMNS = [
    (table, column) for table, schema in SOURCE_SCHEMAS.items() for column in schema
]


def _failure_count_sql(test: DataTest) -> str:
    model, column = test.model, test.column
    if test.parent:
        parent, key = test.parent
        return f"""(
            SELECT count({column}) FROM {model} child
            WHERE NOT EXISTS (FROM {parent} WHERE {parent}.{key} = child.{column})
        )"""
    null_count = f"(SELECT count(*) - count({column}) FROM {model})"
    duplicate_values = (
        f"SELECT {column} AS v FROM {model} GROUP BY v HAVING count(*) > 1"
    )
    duplicate_count = f"(SELECT count(v) FROM ({duplicate_values}))"
    return {
        "not_null": null_count,
        "unique": duplicate_count,
        "primary_key": f"{null_count} + {duplicate_count}",
    }[test.test]


_TEST_RESULTS = union_all(
    f"""SELECT '{test.model}' AS model, '{test.column}' AS column_name, '{test.test}' AS test,
               {_failure_count_sql(test)} AS failures"""
    for test in MODEL_TESTS
)

WAREHOUSE_DATA_TESTS_SQL = f"""
WITH {", ".join(f"{name} AS MATERIALIZED ({model})" for name, model in MODELS.items())}
SELECT *, failures = 0 AS passed FROM ({_TEST_RESULTS})
"""

SOURCE_PRIMARY_KEY_CHECK_SQL = union_all(f"""
    SELECT '{table}' AS table_name, {total("n")} AS row_count,
           {total("n", "has_null")} AS null_key_rows,
           count(*) FILTER (n > 1 AND NOT has_null) AS repeated_keys,
           {total("n", "n > 1 AND NOT has_null")} AS repeated_key_rows,
           null_key_rows = 0 AND repeated_keys = 0 AS passed
    FROM (
        SELECT count(*) AS n, {" OR ".join(f"{column} IS NULL" for column in key)} AS has_null
        FROM {table} GROUP BY {", ".join(key)}
    )
    """ for table, key in PRIMARY_KEYS.items())

SOURCE_FOREIGN_KEY_CHECK_SQL = union_all(
    f"""
    SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
           count(*) - count(c.{column}) AS null_rows, count(c.{column}) AS orphan_rows,
           count(DISTINCT c.{column}) AS orphan_values, orphan_rows = 0 AS passed
    FROM {child} c ANTI JOIN {parent} p ON c.{column} = p.{PRIMARY_KEYS[parent][0]}
    """ for child, columns in FOREIGN_KEYS.items() for column, parent in columns.items()
)


def _is_parseable_sql(column: str, parser=day) -> str:
    return f"CASE WHEN {column} IS NOT NULL THEN {parser(column)} IS NOT NULL END"


_NIGHTS = f"{day('check_out_date')} - {day('check_in_date')}"
_VALUE_RULES = {
    "airports": {
        "latitude_in_range": "abs(latitude) <= 90",
        "longitude_in_range": "abs(longitude) <= 180",
        "coordinates_differ": "latitude <> longitude",
    },
    "customers": {
        "birth_date_valid": _is_parseable_sql("customer_birth_date"),
        "age_plausible": f"{day('customer_birth_date')} BETWEEN '1905-01-11' AND '2025-01-11'",
    },
    "hotel": {"score_in_range": "hotel_score BETWEEN 1 AND 10"},
    "flight_bookings": {
        "departure_date_valid": _is_parseable_sql("departure_date"),
        "departure_time_valid": (
            "regexp_full_match(departure_time, '[0-9]{2}(:[0-5][0-9]){2}') "
            "AND departure_time < '24'"
        ),
        "duration_readable": _is_parseable_sql("flight_duration", minutes),
        "class_known": (
            f"{normalized_text('travel_class')} IN ('economy', 'premium economy', 'business', 'first')"
        ),
        "airports_differ": "airport_src <> airport_dst",
        "price_positive": "price > 0",
    },
    "hotel_bookings": {
        "check_in_date_valid": _is_parseable_sql("check_in_date"),
        "check_out_date_valid": _is_parseable_sql("check_out_date"),
        "at_least_one_night": f"{_NIGHTS} >= 1",
        "at_most_one_year": f"{_NIGHTS} <= 365",
        "price_positive": "price > 0",
    },
}

SOURCE_VALUE_CHECKS_SQL = union_all(f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule, count(holds) AS checked_rows,
           count(*) FILTER (NOT holds) AS failures, failures = 0 AS passed
    FROM (SELECT {condition} AS holds FROM {table})
    """ for table, rules in _VALUE_RULES.items() for rule, condition in rules.items())

FACT_DATE_CHECK_SQL = f"""
SELECT 'not_null' AS test, count(DISTINCT kind) AS failures,
       count(*) FILTER (kind = 'flight') AS flight_bookings_affected,
       count(*) FILTER (kind = 'hotel') AS hotel_bookings_affected
FROM {BOOKINGS} WHERE day IS NULL OR day NOT {IN_CALENDAR}
UNION ALL
SELECT 'unique', 0, 0, 0
"""

CALENDAR_TEST_FAILURES_SQL = f"""
SELECT *, CASE WHEN year(failing_date) < 2010 THEN 'before' ELSE 'after' END AS side
FROM (
    SELECT 'fact_flight_bookings' AS model, 'departure_date' AS column_name,
           trip_id, flight_number, seat_number, departure_date AS failing_date
    FROM {FLIGHTS}
    UNION ALL
    SELECT 'fact_hotel_bookings', 'check_in_date', trip_id, NULL, NULL, check_in_date FROM {STAYS}
    UNION ALL
    SELECT 'fact_hotel_bookings', 'check_out_date', trip_id, NULL, NULL, check_out_date FROM {STAYS}
)
WHERE failing_date NOT {IN_CALENDAR}
"""

HOTEL_FACT_QUARANTINE_SQL = f"""
SELECT trip_id, count(*) AS copies,
       CASE WHEN failed = '' THEN 'published' ELSE 'quarantine' END AS destination,
       nullif(failed, '') AS failed_columns
FROM (
    SELECT trip_id, concat_ws(',',
        CASE WHEN b.customer_id IS DISTINCT FROM c.customer_id THEN 'customer_id' END,
        CASE WHEN b.hotel_id IS DISTINCT FROM h.hotel_id THEN 'hotel_id' END,
        CASE WHEN check_in_date IS NULL OR {day("check_in_date")} {IN_CALENDAR} THEN NULL
             ELSE 'check_in_date' END,
        CASE WHEN check_out_date IS NULL OR {day("check_out_date")} {IN_CALENDAR} THEN NULL
             ELSE 'check_out_date' END
    ) AS failed
    FROM hotel_bookings b
    LEFT JOIN customers c ON b.customer_id = c.customer_id
    LEFT JOIN hotel h ON b.hotel_id = h.hotel_id
)
GROUP BY trip_id, failed
"""

_LANDED_FIELDS = union_all(f"""
    SELECT run_date, file_name, unnest({SOURCE_SCHEMAS[table].names}) AS column_name,
           unnest(fields) AS v
    FROM {parsed_records_sql(table)} WHERE status IN ('sound', 'bad_value')
    """ for table in LANDED_FILES.values())

CSV_TYPE_DRIFT_SQL = f"""
WITH counts AS (
    SELECT run_date, file_name, column_name, count(*) AS fields, count(v) AS filled,
           count(TRY_CAST(v AS BIGINT)) FILTER (regexp_full_match(v, '-?[0-9]+')) AS integers,
           count(*) FILTER (regexp_full_match(v, '{DOUBLE_PATTERN}')) AS doubles,
           count(*) FILTER (v IN ('True', 'False')) AS booleans
    FROM ({_LANDED_FIELDS}) GROUP BY ALL
),
types AS (
    SELECT run_date, file_name, column_name,
           CASE WHEN filled = 0 THEN 'double' WHEN integers = fields THEN 'bigint'
                WHEN doubles = filled THEN 'double' WHEN booleans = fields THEN 'boolean'
                ELSE 'string' END AS inferred_type
    FROM counts
)
SELECT *, lag(inferred_type) OVER by_date AS previous_type,
       ifnull(previous_type <> inferred_type, false) AS drifted
FROM types WINDOW by_date AS (PARTITION BY file_name, column_name ORDER BY run_date)
"""


def _delivery_changes_sql(file_name: str, table: str) -> str:
    key = ", ".join(PRIMARY_KEYS[table])
    return f"""
    WITH steps AS (
        SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run
        FROM (SELECT DISTINCT run_date FROM raw_records WHERE file_name = '{file_name}')
    ),
    keys AS (
        SELECT steps.run_date, bool_or(r.run_date <> steps.run_date) AS was,
               bool_or(r.run_date = steps.run_date) AS is_now,
               count(DISTINCT row({", ".join(SOURCE_SCHEMAS[table].names)})) AS contents
        FROM steps JOIN {valid_records_sql(table)} r ON r.run_date IN (steps.run_date, previous_run)
        WHERE {" AND ".join(f"{column} IS NOT NULL" for column in PRIMARY_KEYS[table])}
        GROUP BY steps.run_date, {key}
    )
    SELECT '{file_name}' AS file_name, run_date, count(*) FILTER (NOT was) AS added_keys,
           count(*) FILTER (was AND is_now AND contents > 1) AS changed_keys,
           count(*) FILTER (was AND is_now AND contents = 1) AS unchanged_keys,
           count(*) FILTER (NOT is_now) AS removed_keys
    FROM keys GROUP BY run_date
    """


CSV_DELIVERY_CHANGES_SQL = union_all(
    _delivery_changes_sql(*landed) for landed in LANDED_FILES.items()
)

CHANGE_FEED_HEALTH_SQL = f"""
SELECT c.received_at::DATE AS received_date, count(DISTINCT c.change_id) AS changes,
       count(*) - changes AS repeats,
       count(DISTINCT c.change_id) FILTER (c.received_at > c.changed_at + INTERVAL 1 HOUR)
           AS late_changes,
       count(DISTINCT c.change_id) FILTER (d.received_at < c.received_at) AS overtaken_changes,
       max(epoch_us(c.received_at) - epoch_us(c.changed_at)) // 1000000 AS max_delay_seconds
FROM flight_changes c JOIN {LATEST_CHANGES} d USING (trip_id, flight_number, seat_number)
GROUP BY received_date
"""

_VERSIONS = {CUSTOMER_SNAPSHOT: CUSTOMER_VERSIONS, HOTEL_SNAPSHOT: HOTEL_VERSIONS}

STALE_SNAPSHOT_ATTRIBUTES_SQL = union_all(
    f"""
    SELECT '{snapshot.name}' AS snapshot_name, '{name}' AS column_name,
           {name in snapshot.tracked} AS tracked, count(*) AS compared_keys,
           count(*) FILTER (v.{name} IS DISTINCT FROM today.{name}) AS stale_keys
    FROM {versions} v JOIN {snapshot.dimension.source} today USING ({snapshot.dimension.id_column})
    WHERE next_date IS NULL
    """
    for snapshot, versions in _VERSIONS.items()
    for name in snapshot.dimension.attributes
)

SOURCE_STAGING_RECONCILIATION_SQL = union_all(f"""
    WITH source AS (SELECT {column.name} AS v FROM {table}),
         staged AS (SELECT {column.name} AS v FROM {csv_round_trip_sql(table)})
    SELECT '{table}' AS table_name, '{column.name}' AS column_name,
           (SELECT count(*) FROM source) AS source_rows,
           (SELECT count(*) FROM staged) AS staged_rows,
           (SELECT count(*) - count(v) FROM source) AS source_nulls,
           (SELECT count(*) - count(v) FROM staged) AS staged_nulls,
           (SELECT count(v) FROM (FROM source EXCEPT FROM staged)) AS lost_values
    """ for table, column in _SOURCE_COLUMNS)

STAGING_COLUMN_PROFILE_SQL = union_all(f"""
    SELECT '{table}' AS table_name, '{column.name}' AS column_name, {total("n")} AS row_count,
           {total("n", "v IS NULL")} AS null_values, count(v) AS distinct_values,
           ifnull(max(n) FILTER (v IS NOT NULL), 0) AS top_value_rows,
           ({"max(length(v))" if column.dataType == TEXT else "NULL"})::INT AS max_length
    FROM (SELECT {column.name} AS v, count(*) AS n FROM {table} GROUP BY v)
    """ for table, column in _SOURCE_COLUMNS)

DOUBLE_BOOKED_SEATS_SQL = f"""
SELECT flight_number, departure_date, seat_number, count(DISTINCT trip_id) AS trips,
       list(DISTINCT trip_id ORDER BY trip_id) AS trip_ids,
       count(DISTINCT customer_id) AS customer_count
FROM {FLIGHTS} WHERE departure_date IS NOT NULL
GROUP BY ALL HAVING trips > 1
"""

DEPARTURE_CONFLICTS_SQL = f"""
SELECT flight_number, departure_date, count(*) AS bookings, concat_ws(',',
           CASE WHEN count(DISTINCT airline_id) > 1 THEN 'airline_id' END,
           CASE WHEN count(DISTINCT aircraft_id) > 1 THEN 'aircraft_id' END,
           CASE WHEN count(DISTINCT airport_src) > 1 THEN 'airport_src' END,
           CASE WHEN count(DISTINCT airport_dst) > 1 THEN 'airport_dst' END,
           CASE WHEN count(DISTINCT departure_time) > 1 THEN 'departure_time' END,
           CASE WHEN count(DISTINCT {minutes("flight_duration")}) > 1 THEN 'flight_duration' END
       ) AS conflicting_columns
FROM {FLIGHTS} WHERE departure_date IS NOT NULL
GROUP BY flight_number, departure_date HAVING conflicting_columns <> ''
"""

OVERLAPPING_STAYS_SQL = f"""
WITH stays AS (FROM {UNIQUE_STAYS} WHERE check_out_date > check_in_date)
SELECT a.trip_id, a.customer_id, a.check_in_date, a.check_out_date, count(*) AS overlap_count
FROM stays a
JOIN stays b ON a.customer_id = b.customer_id AND a.trip_id <> b.trip_id
            AND a.check_in_date < b.check_out_date AND b.check_in_date < a.check_out_date
GROUP BY ALL
"""
