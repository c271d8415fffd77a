"""DuckDB reference queries that give the expected model and report results for tests."""

from __future__ import annotations

from tripmart.functions.crosscheck_sql import FLIGHTS, STAYS, rounded_mean, union_all


def _dimension_sql(table: str, key: str) -> str:
    return f"""
    SELECT md5({key}::VARCHAR) AS sk_{key}, {key} AS nk_{key}, * EXCLUDE ({key}),
           TIMESTAMP '2025-01-11 04:00:00' AS created_at,
           TIMESTAMP '2025-01-11 04:00:00' AS updated_at
    FROM {table}
    """


def _calendar_sql(run_date: str) -> str:
    return f"""
    SELECT d::DATE AS date_id, year(d)::INT AS year, quarter(d)::INT AS quarter,
           month(d)::INT AS month, day(d)::INT AS day, week(d)::INT AS week,
           rpad(dayname(d), 9, ' ') AS day_of_week,
           {run_date} + INTERVAL 4 HOUR AS created_at, {run_date} + INTERVAL 4 HOUR AS updated_at
    FROM (SELECT unnest(generate_series(DATE '2010-01-01', {run_date}, INTERVAL 1 DAY)) AS d)
    """


def _key(column: str, table: str, key: str) -> str:
    match_condition = f"{column} IN (SELECT {key} FROM {table})"
    return f"CASE WHEN {match_condition} THEN md5({column}::VARCHAR) END AS sk_{column}"


def _latest_rows_sql(relation: str, columns: str, day: str, ties: str) -> str:
    return union_all(f"""
        SELECT '{scope}' AS scope,
               (row_number() OVER (ORDER BY {day} DESC NULLS FIRST, {ties}))::INT AS row_no,
               {columns}
        FROM {relation} WHERE {condition}
        QUALIFY row_no <= 10
        """ for scope, condition in (("all", "true"), ("dated", f"{day} IS NOT NULL")))


DIM_CUSTOMERS_SQL = _dimension_sql("customers", "customer_id")
DIM_HOTELS_SQL = _dimension_sql("hotel", "hotel_id")
DIM_AIRLINES_SQL = _dimension_sql("airlines", "airline_id")
DIM_AIRPORTS_SQL = _dimension_sql("airports", "airport_id")
DIM_AIRCRAFTS_SQL = _dimension_sql("aircrafts", "aircraft_id")
DIM_DATE_SQL = _calendar_sql("(SELECT max(run_date) FROM raw_records)")

_CALENDAR_SQL = _calendar_sql("DATE '2025-01-11'")

SHARED_FLIGHT_KEYS = ", ".join(
    [
        _key("airline_id", "airlines", "airline_id"),
        _key("aircraft_id", "aircrafts", "aircraft_id"),
        _key("airport_src", "airports", "airport_id"),
        _key("airport_dst", "airports", "airport_id"),
    ]
)

FACT_FLIGHT_BOOKINGS_SQL = f"""
SELECT *, {_key("customer_id", "customers", "customer_id")}, {SHARED_FLIGHT_KEYS} FROM {FLIGHTS}
"""

FACT_HOTEL_BOOKINGS_SQL = f"""
SELECT *, {_key("customer_id", "customers", "customer_id")}, {_key("hotel_id", "hotel", "hotel_id")}
FROM {STAYS}
"""

FACT_DAILY_BOOKINGS_SQL = f"""
WITH calendar AS (SELECT date_id FROM ({_CALENDAR_SQL})),
flown AS (
    SELECT date_id, count(*) AS n, {rounded_mean("price")} AS mean
    FROM {FLIGHTS} LEFT JOIN calendar ON departure_date = date_id GROUP BY date_id
),
stayed AS (
    SELECT date_id, count(*) AS n, {rounded_mean("price")} AS mean
    FROM {STAYS} LEFT JOIN calendar ON check_in_date = date_id GROUP BY date_id
)
SELECT date_id AS fact_date,
       ifnull(flown.n, 0) AS total_flight_bookings, ifnull(stayed.n, 0) AS total_hotel_bookings,
       ifnull(flown.mean, 0) AS avg_flight_price, ifnull(stayed.mean, 0) AS avg_hotel_price
FROM flown FULL JOIN stayed USING (date_id)
"""

MODELS = {
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_hotels": DIM_HOTELS_SQL,
    "dim_airlines": DIM_AIRLINES_SQL,
    "dim_airports": DIM_AIRPORTS_SQL,
    "dim_aircrafts": DIM_AIRCRAFTS_SQL,
    "dim_date": _CALENDAR_SQL,
    "fact_flight_bookings": FACT_FLIGHT_BOOKINGS_SQL,
    "fact_hotel_bookings": FACT_HOTEL_BOOKINGS_SQL,
    "fact_daily_bookings": FACT_DAILY_BOOKINGS_SQL,
}

_FACT_FOREIGN_KEY_EXPRS = {
    "fact_flight_bookings": (
        "sk_customer_id || sk_airline_id || sk_aircraft_id || sk_airport_src || sk_airport_dst"
    ),
    "fact_hotel_bookings": "sk_customer_id || sk_hotel_id",
    "fact_daily_bookings": "fact_date",
}

BUILD_STAR_SCHEMA_SQL = union_all(f"""
    SELECT '{name}' AS model, count(*) AS row_count,
           count(*) - count({_FACT_FOREIGN_KEY_EXPRS.get(name, "*")}) AS unlinked_rows
    FROM ({model_sql})
    """ for name, model_sql in MODELS.items())

REPORT_LATEST_DAYS_SQL = f"""
SELECT row_number() OVER (ORDER BY fact_date DESC NULLS FIRST, total_hotel_bookings)::INT AS row_no,
       *
FROM ({FACT_DAILY_BOOKINGS_SQL})
QUALIFY row_no <= 10
"""

REPORT_LATEST_FLIGHTS_SQL = _latest_rows_sql(
    FLIGHTS,
    columns="flight_number, departure_date, travel_class, seat_number, price",
    day="departure_date",
    ties="flight_number, travel_class, seat_number, price",
)

REPORT_LATEST_STAYS_SQL = _latest_rows_sql(
    STAYS,
    columns="hotel_id, check_in_date, check_out_date, price, breakfast_included",
    day="check_in_date",
    ties="hotel_id, check_out_date, price, breakfast_included",
)

PARAMETER_BOOKING_SEARCH_SQL = f"""
SELECT search_id, trip_id, flight_number, seat_number, departure_date, travel_class, price
FROM {FLIGHTS}
JOIN (
    VALUES (1, 'Business', DATE '2024-01-01', DATE '2024-12-31', 1000),
           (2, 'Economy', DATE '2024-12-20', DATE '2025-01-11', 0),
           (3, 'First'' OR ''1''=''1', DATE '2010-01-01', DATE '2025-01-11', 0)
) searches (search_id, travel_class, first_day, last_day, min_price) USING (travel_class)
WHERE departure_date BETWEEN first_day AND last_day AND price >= min_price
"""

INNER_JOIN_BOOKINGS_SQL = """
SELECT f.* EXCLUDE (price), f.price AS price_x,
       h.hotel_id, h.check_in_date, h.check_out_date, h.price AS price_y, h.breakfast_included
FROM flight_bookings f
JOIN hotel_bookings h ON f.trip_id = h.trip_id AND f.customer_id IS NOT DISTINCT FROM h.customer_id
"""

DEPARTURE_SURROGATE_KEYS_SQL = """
SELECT airline_id, flight_number, departure_date,
       md5(array_to_string(
           [ifnull(part, '_dbt_utils_surrogate_key_null_')
            FOR part IN [airline_id::VARCHAR, flight_number, departure_date]], '-'
       )) AS sk_departure_id,
       count(*) AS bookings
FROM flight_bookings
GROUP BY airline_id, flight_number, departure_date
"""
