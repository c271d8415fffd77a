"""DuckDB reference queries for the batch jobs' expected tables and reports, used by the tests."""

from __future__ import annotations

from tripmart.functions.crosscheck_sql import (
    BOOKINGS,
    CUSTOMER_VERSIONS,
    LATEST_CHANGES,
    FLIGHTS,
    HOTEL_VERSIONS,
    day,
    rounded_mean,
    total,
    union_all,
)
from tripmart.plans.crosscheck_sql import FACT_DAILY_BOOKINGS_SQL
from tripmart.plans.facts import BOOKING_FOREIGN_KEYS
from tripmart.sources.crosscheck_sql import parsed_records_sql, valid_records_sql
from tripmart.sources.csv_records import LANDED_FILES
from tripmart.sources.schemas import FLIGHT_COLUMNS, NUMBER, SOURCE_SCHEMAS, TEXT


def _latest_extract_sql(extracts: str) -> str:
    return f"""(
        SELECT DISTINCT * EXCLUDE (extract_date) FROM {extracts}
        WHERE extract_date = (SELECT max(extract_date) FROM {extracts})
    )"""


def _snapshot_sql(versions: str, key: str) -> str:
    return f"""
    SELECT md5({key}::VARCHAR) AS sk_{key}, {key} AS nk_{key},
           * EXCLUDE ({key}, extract_date, next_date),
           extract_date + INTERVAL 4 HOUR AS created_at,
           extract_date + INTERVAL 4 HOUR AS updated_at,
           md5({key} || '-' || extract_date || ' 05:00:00') AS dbt_scd_id,
           extract_date + INTERVAL 5 HOUR AS dbt_updated_at,
           extract_date + INTERVAL 5 HOUR AS dbt_valid_from,
           next_date + INTERVAL 5 HOUR AS dbt_valid_to
    FROM {versions}
    """


def _snapshot_runs_sql(name: str, extracts: str, versions: str, key: str) -> str:
    return f"""
    WITH runs AS (
        SELECT extract_date AS run_date, count(DISTINCT {key}) AS ids FROM {extracts} GROUP BY ALL
    ),
    firsts AS (SELECT min(extract_date) AS first_date FROM {extracts} GROUP BY {key}),
    counts AS (
        SELECT *,
               (SELECT count(*) FROM firsts WHERE first_date = run_date) AS new_keys,
               (SELECT count(*) FROM firsts WHERE first_date <= run_date) AS known,
               (SELECT count(*) FROM {versions} WHERE extract_date = run_date) AS opened,
               (SELECT count(*) FROM {versions} WHERE extract_date <= run_date) AS total_versions
        FROM runs
    )
    SELECT '{name}' AS snapshot_name, run_date, new_keys, opened - new_keys AS changed_keys,
           ids - opened AS unchanged_keys, known - ids AS absent_keys, total_versions
    FROM counts
    """


def _staged_columns_sql(table: str) -> str:
    column_stats = union_all(f"""
        SELECT '{table}' AS table_name, '{name}' AS column_name, run_date,
               count(*) FILTER (status = 'sound') AS loaded_rows,
               count(*) FILTER (status LIKE 'bad%') AS damaged_records,
               count(*) FILTER (status = 'sound' AND {name} IS NULL) AS null_values,
               count(DISTINCT {name}) FILTER (status = 'sound') AS distinct_values
        FROM latest GROUP BY run_date
        """ for name in SOURCE_SCHEMAS[table].names)
    latest = (
        f"FROM {parsed_records_sql(table)} QUALIFY run_date = max(run_date) OVER ()"
    )
    return f"WITH latest AS MATERIALIZED ({latest}) {column_stats}"


DAILY_ELT_RUN_SQL = FACT_DAILY_BOOKINGS_SQL

DAILY_ELT_RESUME_SQL = f"""
SELECT attempts.*, figures.*
FROM (
    VALUES (1, 'extract', 'done'), (1, 'load', 'failed'), (1, 'transform', 'not_started'),
           (2, 'extract', 'skipped'), (2, 'load', 'done'), (2, 'transform', 'done'),
           (3, 'extract', 'skipped'), (3, 'load', 'skipped'), (3, 'transform', 'skipped')
) attempts (attempt, stage, outcome)
LEFT JOIN (
    SELECT count(*) FILTER (kind = 'flight') AS flight_rows,
           count(*) FILTER (kind = 'hotel') AS hotel_rows, {total("price")} AS price_total
    FROM {BOOKINGS}
) figures ON outcome IN ('done', 'skipped')
"""

_WRITTEN_AS_EMPTY_CONDITIONS = {TEXT: "v = ''", NUMBER: "isnan(v)"}

EXTRACT_SOURCE_TABLES_SQL = union_all(
    f"""
    SELECT '{table}' AS table_name, '{column.name}' AS column_name, {position} AS column_position,
           count(*) AS row_count,
           count(*) FILTER (v IS NULL OR {_WRITTEN_AS_EMPTY_CONDITIONS.get(column.dataType, "false")})
               AS empty_fields,
           {total("length(v)") if column.dataType == TEXT else "NULL::BIGINT"} AS text_chars
    FROM (SELECT {column.name} AS v FROM {table})
    """
    for table, schema in SOURCE_SCHEMAS.items()
    for position, column in enumerate(schema, start=1)
)

LOAD_STAGING_TABLES_SQL = union_all(map(_staged_columns_sql, LANDED_FILES.values()))

CSV_APPEND_LOAD_SQL = f"""
SELECT * FROM hotel_bookings
UNION ALL
SELECT * EXCLUDE (record_id, run_date) FROM {valid_records_sql("hotel_bookings")}
WHERE run_date = (SELECT max(run_date) FROM raw_records WHERE file_name = 'hotel_bookings.csv')
"""


def _daily_metrics_by_run_sql(table: str, column: str) -> str:
    return f"""(
        SELECT run_date,
               CASE WHEN {day(column)} BETWEEN DATE '2010-01-01' AND run_date THEN {day(column)} END
                   AS fact_date,
               count(trip_id) AS n, {rounded_mean("price")} AS mean
        FROM {valid_records_sql(table)} GROUP BY run_date, fact_date
    )"""


ELT_BACKFILL_SQL = f"""
SELECT run_date, fact_date,
       ifnull(flown.n, 0) AS total_flight_bookings, ifnull(stayed.n, 0) AS total_hotel_bookings,
       ifnull(flown.mean, 0) AS avg_flight_price, ifnull(stayed.mean, 0) AS avg_hotel_price
FROM {_daily_metrics_by_run_sql("flight_bookings", "departure_date")} flown
FULL JOIN {_daily_metrics_by_run_sql("hotel_bookings", "check_in_date")} stayed USING (run_date, fact_date)
"""

DAILY_FACT_RESTATEMENTS_SQL = f"""
WITH facts AS MATERIALIZED ({ELT_BACKFILL_SQL}),
figures (run, fact_date, kind, n, mean) AS (
    SELECT run_date, fact_date, 'flight', total_flight_bookings, avg_flight_price FROM facts
    UNION ALL
    SELECT run_date, fact_date, 'hotel', total_hotel_bookings, avg_hotel_price FROM facts
),
steps AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run
    FROM (SELECT DISTINCT run_date FROM facts)
)
SELECT run_date, previous_run, fact_date, kind,
       ifnull(max(n) FILTER (run = previous_run), 0) AS old_total,
       ifnull(max(mean) FILTER (run = previous_run), 0) AS old_avg_price,
       ifnull(max(n) FILTER (run = run_date), 0) AS new_total,
       ifnull(max(mean) FILTER (run = run_date), 0) AS new_avg_price
FROM steps JOIN figures ON run IN (run_date, previous_run) AND fact_date <= previous_run
GROUP BY ALL HAVING old_total <> new_total OR old_avg_price <> new_avg_price
"""

_HISTORIES = [
    ("dim_customer_snapshot", "customer_extracts", CUSTOMER_VERSIONS, "customer_id"),
    ("dim_hotel_snapshot", "hotel_extracts", HOTEL_VERSIONS, "hotel_id"),
]

DAILY_SNAPSHOT_RUN_SQL = union_all(
    _snapshot_runs_sql(*history) for history in _HISTORIES
)

# A valid history passes every test, so only the number of versions each test checks can vary.
_CHECKED_VERSIONS = {
    "latest_is_open": "count(*) - count(next_date)",
    "ends_where_next_starts": "count(next_date)",
    "ends_after_its_start": "count(next_date)",
    "differs_from_previous": "count(next_date)",
    "key_follows_from_id": "count(*)",
}

SNAPSHOT_DATA_TESTS_SQL = union_all(
    f"""
    SELECT '{name}' AS table_name, '{rule}' AS rule, {count_expr} AS checked_rows,
           0::BIGINT AS failures, true AS passed
    FROM {versions}
    """
    for name, _, versions, _ in _HISTORIES
    for rule, count_expr in _CHECKED_VERSIONS.items()
)

DIM_CUSTOMER_SNAPSHOT_SQL = _snapshot_sql(CUSTOMER_VERSIONS, "customer_id")
DIM_HOTEL_SNAPSHOT_SQL = _snapshot_sql(HOTEL_VERSIONS, "hotel_id")

CUSTOMER_SNAPSHOT_INCREMENT_SQL = f"""
SELECT coalesce(o.customer_id, n.customer_id) AS customer_id,
       CASE WHEN o.customer_id IS NULL THEN 'new' WHEN n.customer_id IS NULL THEN 'absent'
            WHEN o.customer_country IS DISTINCT FROM n.customer_country THEN 'changed'
            ELSE 'stale' END AS action,
       o.customer_country AS old_country, n.customer_country AS new_country,
       (CASE WHEN action = 'changed' THEN 2 ELSE 1 END)::BIGINT AS versions
FROM {_latest_extract_sql("customer_extracts")} o FULL JOIN customers n ON o.customer_id = n.customer_id
WHERE o IS DISTINCT FROM n
"""

_HOTEL_CHANGES = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in ("hotel_name", "hotel_address", "city", "country", "hotel_score")
)

DIM_HOTELS_OVERWRITE_SQL = f"""
SELECT coalesce(o.hotel_id, n.hotel_id) AS nk_hotel_id, md5(nk_hotel_id::VARCHAR) AS sk_hotel_id,
       CASE WHEN o.hotel_id IS NULL THEN 'added' WHEN n.hotel_id IS NULL THEN 'dropped'
            ELSE 'altered' END AS action,
       CASE WHEN action = 'altered' THEN concat_ws(',', {_HOTEL_CHANGES}) END AS changed_columns
FROM {_latest_extract_sql("hotel_extracts")} o FULL JOIN hotel n ON o.hotel_id = n.hotel_id
WHERE o IS DISTINCT FROM n
"""

LATE_CUSTOMER_KEY_REPAIR_SQL = f"""
SELECT trip_id, flight_number, seat_number, f.customer_id,
       md5(c.customer_id::VARCHAR) AS sk_customer_id,
       CASE WHEN c.customer_id IS NOT NULL THEN 'repaired'
            WHEN f.customer_id IS NULL THEN 'no_customer' ELSE 'still_unknown' END AS status
FROM flight_bookings f
ANTI JOIN {_latest_extract_sql("customer_extracts")} earlier ON f.customer_id = earlier.customer_id
LEFT JOIN customers c ON f.customer_id = c.customer_id
"""

_UNKNOWN_IDS = union_all(
    f"""
    SELECT '{dimension.name}' AS dimension, b.{column}::VARCHAR AS natural_key
    FROM {table} b ANTI JOIN {dimension.source} d ON b.{column} = d.{dimension.id_column}
    """
    for table, foreign_keys in BOOKING_FOREIGN_KEYS.items()
    for column, dimension in foreign_keys.items()
)

INFERRED_DIMENSION_MEMBERS_SQL = f"""
SELECT DISTINCT *, md5(natural_key) AS surrogate_key
FROM ({_UNKNOWN_IDS}) WHERE natural_key IS NOT NULL
"""

TABLE_APPEND_FLIGHTS_SQL = f"""
SELECT batch_date, appended_rows,
       ((SELECT count(*) FROM flight_bookings) + sum(appended_rows) OVER so_far)::BIGINT
           AS table_rows,
       ((SELECT {total("price")} FROM flight_bookings) + sum(prices) OVER so_far)::BIGINT
           AS price_total
FROM (
    SELECT received_at::DATE AS batch_date, count(*) AS appended_rows, {total("price")} AS prices
    FROM (SELECT DISTINCT * FROM flight_changes WHERE change_kind = 'insert') GROUP BY batch_date
)
WINDOW so_far AS (ORDER BY batch_date)
"""

FLIGHT_CHANGES_MERGE_SQL = f"""
SELECT DISTINCT *, NULL::BIGINT AS last_change_id
FROM flight_bookings ANTI JOIN flight_changes USING (trip_id, flight_number, seat_number)
UNION ALL
SELECT {", ".join(FLIGHT_COLUMNS)}, change_id FROM {LATEST_CHANGES} WHERE change_kind <> 'delete'
"""

FACT_DAILY_INCREMENTAL_SQL = f"""
WITH states AS (
    SELECT departure_date, price, true AS in_old, true AS in_new
    FROM flight_bookings ANTI JOIN flight_changes USING (trip_id, flight_number, seat_number)
    UNION ALL
    SELECT departure_date, price, true, false
    FROM flight_bookings SEMI JOIN flight_changes USING (trip_id, flight_number, seat_number)
    UNION ALL
    SELECT departure_date, price, false, true FROM {LATEST_CHANGES} WHERE change_kind <> 'delete'
)
SELECT CASE WHEN {day("departure_date")} BETWEEN DATE '2010-01-01' AND DATE '2025-01-18'
            THEN {day("departure_date")} END AS fact_date,
       count(*) FILTER (in_old) AS old_total, count(*) FILTER (in_new) AS new_total,
       {rounded_mean("CASE WHEN in_old THEN price END")} AS old_avg_price,
       {rounded_mean("CASE WHEN in_new THEN price END")} AS new_avg_price
FROM states GROUP BY fact_date HAVING bool_or(in_old <> in_new)
"""

TRANSACTIONAL_BOOKING_CHANGES_SQL = f"""
WITH surcharged AS (
    SELECT ifnull(price IS NOT NULL AND departure_date > DATE '2025-01-11', false) AS is_raised,
           price + 25 * is_raised::INT AS new_price
    FROM {FLIGHTS}
)
SELECT 1 AS statement_no, 'committed' AS status, count(*) FILTER (is_raised) AS affected_rows,
       count(*) AS table_rows, {total("new_price")} AS price_total
FROM surcharged
UNION ALL
SELECT 2, 'rolled_back', 0, count(*), {total("new_price")} FROM surcharged
UNION ALL
SELECT 3, 'committed', count(*) FILTER (new_price < 0), count(*) FILTER (ifnull(new_price, 0) >= 0),
       {total("new_price", "new_price >= 0")}
FROM surcharged
"""


def _repaired_history_sql(table: str, key: str, tracked_columns: str) -> str:
    return f"""
    WITH latest AS (
        FROM {table} WHERE dbt_valid_from IS NOT NULL
        QUALIFY version_id = max(version_id) OVER (PARTITION BY nk_{key}, dbt_valid_from)
    ),
    changes AS (
        FROM latest QUALIFY row({tracked_columns}) IS DISTINCT FROM
            lag(row({tracked_columns})) OVER (PARTITION BY nk_{key} ORDER BY dbt_valid_from)
    ),
    remaining AS (
        SELECT version_id, md5(nk_{key}::VARCHAR) AS surrogate_key, dbt_valid_from AS valid_from,
               lead(dbt_valid_from) OVER (PARTITION BY nk_{key} ORDER BY dbt_valid_from) AS valid_to
        FROM changes
    )
    SELECT '{table}' AS table_name, version_id, nk_{key} AS natural_id,
           CASE WHEN dbt_valid_from IS NULL THEN 'undated'
                WHEN version_id NOT IN (SELECT version_id FROM latest) THEN 'superseded'
                WHEN valid_from IS NULL THEN 'merged'
                WHEN sk_{key} = surrogate_key AND dbt_valid_to IS NOT DISTINCT FROM valid_to
                    THEN 'kept'
                ELSE 'mended' END AS action,
           surrogate_key, valid_from, valid_to
    FROM {table} LEFT JOIN remaining USING (version_id)
    """


SNAPSHOT_HISTORY_REPAIR_SQL = union_all(
    [
        _repaired_history_sql("customer_history", "customer_id", "customer_country"),
        _repaired_history_sql(
            "hotel_history", "hotel_id", "city, country, hotel_score"
        ),
    ]
)

_IS_CLOSED = """coalesce(
    customer_id IN (SELECT customer_id FROM customer_extracts)
        AND customer_id NOT IN (SELECT customer_id FROM customers),
    false
)"""

CLOSED_ACCOUNT_ERASURE_SQL = union_all(
    [
        f"""
        SELECT 'dim_customer_snapshot' AS table_name, count(*) AS rows_before,
               count(*) FILTER (is_closed) AS affected_rows,
               count(*) FILTER (NOT is_closed) + (
                   SELECT count(*) FROM customers c ANTI JOIN {CUSTOMER_VERSIONS} v
                   ON v.customer_id = c.customer_id AND v.next_date IS NULL
                      AND v.customer_country IS NOT DISTINCT FROM c.customer_country
               ) AS rows_after,
               (SELECT count(*) FROM customers) AS customers_after
        FROM (SELECT {_IS_CLOSED} AS is_closed FROM {CUSTOMER_VERSIONS})
        """,
        *[f"""
            SELECT '{table}', count(*), count(*) FILTER (is_closed), count(*),
                   count(DISTINCT customer_id) FILTER (NOT is_closed)
            FROM (SELECT customer_id, {_IS_CLOSED} AS is_closed FROM {table})
            """ for table in BOOKING_FOREIGN_KEYS],
    ]
)


def _model_metrics_sql(run_date: str) -> str:
    def landed_sql(table: str) -> str:
        return f"(FROM landed_{table} WHERE run_date = '{run_date}')"

    def fact_dates_sql(table: str, column: str) -> str:
        is_on_calendar = f"{day(column)} BETWEEN DATE '2010-01-01' AND run_date"
        return (
            f"SELECT IF({is_on_calendar}, {column}, '{table}') FROM {landed_sql(table)}"
        )

    date_queries = fact_dates_sql("flight_bookings", "departure_date"), fact_dates_sql(
        "hotel_bookings", "check_in_date"
    )
    count_only_models = {
        **{f"dim_{table}": table for table in ("aircrafts", "airlines", "airports")},
        "dim_customers": landed_sql("customers"),
        "dim_hotels": landed_sql("hotel"),
        "dim_date": f"range(DATE '{run_date}' - DATE '2009-12-31')",
        "fact_daily_bookings": f"({' UNION '.join(date_queries)})",
    }
    return union_all(
        [
            f"SELECT '{name}', count(*), NULL::BIGINT FROM {relation}"
            for name, relation in count_only_models.items()
        ]
        + [
            f"SELECT 'fact_{t}', count(*), {total('price')} FROM {landed_sql(t)}"
            for t in BOOKING_FOREIGN_KEYS
        ]
    )


_LANDED_CTES = ", ".join(
    f"landed_{table} AS MATERIALIZED {valid_records_sql(table)}"
    for table in LANDED_FILES.values()
)

WAREHOUSE_PUBLISH_SQL = f"WITH {_LANDED_CTES}\n" + union_all(f"""
    SELECT unnest({attempts}) AS attempt, model, DATE '{run_date}' AS shown_run_date,
           row_count, price_total
    FROM ({_model_metrics_sql(run_date)}) models (model, row_count, price_total)
    """ for attempts, run_date in [([1, 2], "2025-01-09"), ([3, 4], "2025-01-11")])
