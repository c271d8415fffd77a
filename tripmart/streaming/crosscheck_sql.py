"""DuckDB reference queries that tests use to verify each streaming job's final output."""

from __future__ import annotations

from tripmart.functions.crosscheck_sql import (
    LATEST_CHANGES,
    HOTEL_VERSIONS,
    UNIQUE_FLIGHTS,
    UNIQUE_STAYS,
    day,
    total,
)
from tripmart.plans.crosscheck_sql import FACT_DAILY_BOOKINGS_SQL, SHARED_FLIGHT_KEYS
from tripmart.sources.crosscheck_sql import valid_records_sql

STREAM_DAILY_BOOKINGS_SQL = FACT_DAILY_BOOKINGS_SQL

STREAM_TRIP_PACKAGES_SQL = f"""
SELECT trip_id, flight_number, seat_number, hotel_id, departure_date, check_in_date,
       f.price AS flight_price, h.price AS hotel_price
FROM {UNIQUE_FLIGHTS} f JOIN {UNIQUE_STAYS} h USING (trip_id)
WHERE check_in_date - departure_date IN (0, 1, 2)
"""

STREAM_CSV_FLIGHT_FACTS_SQL = f"""
SELECT record_id, run_date, trip_id, flight_number, seat_number,
       {day("departure_date")} AS departure_date, price, {SHARED_FLIGHT_KEYS}
FROM {valid_records_sql("flight_bookings")}
"""

STREAM_FLIGHT_UPSERTS_SQL = f"""
SELECT trip_id, flight_number, seat_number, change_id AS last_change_id,
       changed_at AS last_changed_at, departure_date, price,
       change_kind = 'delete' AS deleted, changes
FROM {LATEST_CHANGES}
JOIN (
    SELECT trip_id, flight_number, seat_number, count(DISTINCT change_id) AS changes
    FROM flight_changes GROUP BY ALL
) USING (trip_id, flight_number, seat_number)
"""

STREAM_HOURLY_CHANGES_SQL = f"""
SELECT date_trunc('hour', changed_at) AS hour_start,
       count(*) FILTER (change_kind = 'insert' AND NOT is_late) AS inserts,
       count(*) FILTER (change_kind = 'update' AND NOT is_late) AS updates,
       count(*) FILTER (change_kind = 'delete' AND NOT is_late) AS deletes,
       {total("price", "change_kind = 'insert' AND NOT is_late")} AS inserted_value,
       count(*) FILTER (is_late) AS late_changes
FROM (SELECT DISTINCT *, received_at > changed_at + INTERVAL 1 HOUR AS is_late FROM flight_changes)
GROUP BY hour_start
"""

STREAM_BOOKING_SESSIONS_SQL = """
WITH paused AS (
    SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at)
                           + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM flight_changes WHERE customer_id IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY changed_at) AS n
    FROM paused
)
SELECT customer_id, min(changed_at) AS session_start, max(changed_at) AS session_end,
       count(*) AS changes, count(*) FILTER (change_kind = 'delete') AS deletes
FROM numbered GROUP BY customer_id, n
"""

STREAM_HOTEL_SNAPSHOT_SQL = f"""
SELECT hotel_id, extract_date AS valid_from, next_date AS valid_to,
       hotel_name, city, country, hotel_score
FROM {HOTEL_VERSIONS}
"""
