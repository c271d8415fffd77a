"""DuckDB reference queries that produce the expected test results for the exact analyses."""

from __future__ import annotations

from tripmart.functions.crosscheck_sql import (
    BOOKINGS,
    CUSTOMER_VERSIONS,
    LATEST_CHANGES,
    FLIGHTS,
    HOTEL_VERSIONS,
    IN_CALENDAR,
    UNIQUE_BOOKINGS,
    UNIQUE_FLIGHTS,
    UNIQUE_STAYS,
    day,
    normalized_text,
    minutes,
    month,
    rounded_mean,
    total,
)

_HAS_ROUTE = "airport_src IS NOT NULL AND airport_dst IS NOT NULL"

DAILY_VOLUME_TREND_SQL = f"""
WITH days AS (
    SELECT unnest(['flight', 'hotel']) AS kind, d::DATE AS day
    FROM generate_series(DATE '2010-01-01', DATE '2025-01-11', INTERVAL 1 DAY) calendar (d)
),
daily AS (
    SELECT kind, day, count(trip_id) AS bookings, sum(price) AS prices, count(price) AS priced
    FROM days LEFT JOIN {BOOKINGS} USING (kind, day) GROUP BY kind, day
)
SELECT kind, day AS date_id, bookings, avg(bookings) OVER week AS avg_bookings_7d,
       sum(prices) OVER four_weeks / nullif(sum(priced) OVER four_weeks, 0) AS avg_price_28d,
       lag(bookings, 364) OVER (PARTITION BY kind ORDER BY day) AS bookings_year_ago
FROM daily
WINDOW week AS (PARTITION BY kind ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING),
       four_weeks AS (PARTITION BY kind ORDER BY day RANGE INTERVAL 27 DAYS PRECEDING)
"""

DAILY_VOLUME_ANOMALIES_SQL = f"""
SELECT *, CASE WHEN bookings > usual_bookings THEN 'spike' ELSE 'drop' END AS direction
FROM (
    SELECT kind, date_id, bookings, median(bookings) OVER earlier_weeks AS usual_bookings
    FROM ({DAILY_VOLUME_TREND_SQL})
    WINDOW earlier_weeks AS (
        PARTITION BY kind, dayname(date_id) ORDER BY date_id
        RANGE BETWEEN INTERVAL 56 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING
    )
)
WHERE usual_bookings > 0
  AND abs(bookings - usual_bookings) > greatest(usual_bookings / 4, 4 * sqrt(usual_bookings))
"""

CALENDAR_ROLLUP_SQL = f"""
SELECT kind,
       CASE grouping(year, quarter, month)
            WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, quarter, month, count(*) AS bookings, count(DISTINCT customer_id) AS customer_count,
       {rounded_mean("price")} AS avg_price
FROM (
    SELECT *, year(day)::INT AS year, quarter(day)::INT AS quarter, month(day)::INT AS month
    FROM {BOOKINGS} WHERE day {IN_CALENDAR}
)
GROUP BY kind, ROLLUP (year, quarter, month)
"""

FLIGHT_SALES_CUBE_SQL = f"""
SELECT grouping(customer_country, airline_country, year)::INT AS total_mask,
       customer_country, airline_country, year,
       count(*) AS bookings, count(DISTINCT trip_id) AS trips, {total("price")} AS revenue
FROM (
    SELECT trip_id, price, customer_country, country AS airline_country,
           year(departure_date)::INT AS year
    FROM {FLIGHTS} LEFT JOIN customers USING (customer_id) LEFT JOIN airlines USING (airline_id)
)
GROUP BY CUBE (customer_country, airline_country, year) HAVING bookings > 0
"""

MONTHLY_FARE_CHANGE_SQL = f"""
WITH monthly AS (
    SELECT {normalized_text("travel_class")} AS travel_class, {month("departure_date")} AS month,
           count(*) AS tickets, avg(price) AS avg_price
    FROM {FLIGHTS} WHERE price IS NOT NULL AND departure_date {IN_CALENDAR} GROUP BY 1, 2
)
SELECT now.*, now.avg_price / nullif(m.avg_price, 0) AS month_ratio,
       now.avg_price / nullif(y.avg_price, 0) AS year_ratio
FROM monthly now
LEFT JOIN monthly m ON m.travel_class IS NOT DISTINCT FROM now.travel_class
                   AND m.month + INTERVAL 1 MONTH = now.month
LEFT JOIN monthly y ON y.travel_class IS NOT DISTINCT FROM now.travel_class
                   AND y.month + INTERVAL 1 YEAR = now.month
"""

FARE_INDEX_SQL = f"""
WITH sold AS (
    SELECT airport_src, airport_dst, {normalized_text("travel_class")} AS class, departure_date, price
    FROM {FLIGHTS}
    WHERE {_HAS_ROUTE} AND travel_class IS NOT NULL AND price > 0 AND departure_date {IN_CALENDAR}
),
base AS (
    SELECT airport_src, airport_dst, class, count(*) AS quantity, avg(price) AS base_price
    FROM sold WHERE year(departure_date) = 2022 GROUP BY ALL
),
monthly AS (
    SELECT airport_src, airport_dst, class, {month("departure_date")} AS month, avg(price) AS price
    FROM sold GROUP BY ALL
)
SELECT month, count(*) AS products,
       100 * sum(quantity * price) / sum(quantity * base_price) AS fare_index,
       sum(quantity * base_price) / (SELECT sum(quantity * base_price) FROM base) AS coverage
FROM monthly JOIN base USING (airport_src, airport_dst, class) GROUP BY month
"""

FLIGHT_REVENUE_BRIDGE_SQL = f"""
WITH sales AS (
    SELECT {month("departure_date")} AS month,
           row(airport_src, airport_dst, {normalized_text("travel_class")}) AS product,
           count(*) AS n, sum(price) AS amount
    FROM {FLIGHTS} WHERE price > 0 AND departure_date BETWEEN '2010-01-01' AND '2024-12-31'
    GROUP BY ALL
),
months AS (
    SELECT a.month, sum(a.n) AS tickets, sum(a.amount)::BIGINT AS earned,
           ifnull(sum(a.amount - a.n * (b.amount / b.n)), 0) AS repriced
    FROM sales a
    LEFT JOIN sales b
      ON b.month = a.month - INTERVAL 1 YEAR AND a.product IS NOT DISTINCT FROM b.product
    GROUP BY a.month
)
SELECT a.month, a.earned AS revenue, b.earned AS revenue_year_ago,
       (a.tickets / b.tickets - 1) * b.earned AS volume_effect, a.repriced AS price_effect,
       revenue - revenue_year_ago - volume_effect - price_effect AS mix_effect
FROM months a JOIN months b ON b.month = a.month - INTERVAL 1 YEAR
"""

ROUTE_FARE_PERCENTILES_SQL = f"""
SELECT airport_src, airport_dst, {normalized_text("travel_class")} AS travel_class, count(*) AS tickets,
       min(price) AS min_price, quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50,
       quantile_cont(price, 0.9) AS p90, max(price) AS max_price
FROM flight_bookings WHERE {_HAS_ROUTE} AND price IS NOT NULL GROUP BY 1, 2, 3
"""

FARE_OUTLIERS_SQL = f"""
WITH grouped AS (
    SELECT *, (airport_src, airport_dst, {normalized_text("travel_class")}) AS product
    FROM {UNIQUE_FLIGHTS} WHERE {_HAS_ROUTE} AND price IS NOT NULL
),
centred AS (
    SELECT *, median(price::DOUBLE) OVER (PARTITION BY product) AS median_price FROM grouped
)
SELECT trip_id, flight_number, seat_number, price, median_price,
       median(abs(price - median_price)) OVER (PARTITION BY product) AS median_deviation
FROM centred
QUALIFY count(*) OVER (PARTITION BY product) >= 10 AND median_deviation > 0
    AND abs(price - median_price) > 6 * median_deviation
"""

ROUTE_PRICE_ELASTICITY_SQL = f"""
SELECT airport_src, airport_dst, count(*) AS weeks,
       CASE WHEN count(DISTINCT mean_price) = 1 THEN NULL WHEN count(DISTINCT n) = 1 THEN 0
            ELSE covar_pop(ln(n), ln(mean_price)) / var_pop(ln(mean_price)) END AS elasticity
FROM (
    SELECT airport_src, airport_dst, count(*) AS n, sum(price) / count(*) AS mean_price
    FROM {FLIGHTS} WHERE {_HAS_ROUTE} AND price > 0 AND departure_date {IN_CALENDAR}
    GROUP BY airport_src, airport_dst, yearweek(departure_date)
)
GROUP BY airport_src, airport_dst HAVING weeks >= 8
"""

TOP_ROUTES_BY_MONTH_SQL = f"""
SELECT month,
       row_number() OVER (PARTITION BY month ORDER BY bookings DESC, airport_src, airport_dst)::INT
           AS route_rank,
       airport_src, airport_dst, src.city AS src_city, dst.city AS dst_city, bookings, revenue,
       bookings / sum(bookings) OVER (PARTITION BY month) AS month_share
FROM (
    SELECT {month("departure_date")} AS month, airport_src, airport_dst,
           count(*) AS bookings, {total("price")} AS revenue
    FROM {FLIGHTS} WHERE {_HAS_ROUTE} AND departure_date {IN_CALENDAR} GROUP BY 1, 2, 3
)
LEFT JOIN airports src ON src.airport_id = airport_src
LEFT JOIN airports dst ON dst.airport_id = airport_dst
QUALIFY route_rank <= 10
"""

AIRLINE_ROUTE_SHARE_SQL = f"""
WITH sold AS (
    SELECT airport_src, airport_dst, airline_id,
           count(*) AS n, sum(price) AS prices, count(price) AS priced
    FROM flight_bookings WHERE {_HAS_ROUTE} AND airline_id IS NOT NULL GROUP BY ALL
)
SELECT airport_src, airport_dst, own.airline_id, own.n AS bookings,
       own.n / sum(peer.n) AS route_share, own.prices / nullif(own.priced, 0) AS avg_price,
       sum(peer.prices) FILTER (peer.airline_id <> own.airline_id)
           / sum(peer.priced) FILTER (peer.airline_id <> own.airline_id) AS rival_avg_price,
       sum(peer.n * peer.n) / (sum(peer.n) * sum(peer.n)) AS concentration
FROM sold own JOIN sold peer USING (airport_src, airport_dst)
GROUP BY airport_src, airport_dst, own.airline_id, own.n, own.prices, own.priced
"""

AIRPORT_DAILY_TRAFFIC_SQL = f"""
WITH outbound AS (
    SELECT airport_src AS airport_id, departure_date AS date_id, count(*) AS seats,
           count(DISTINCT flight_number) AS flights
    FROM {FLIGHTS} GROUP BY ALL
),
inbound AS (
    SELECT airport_dst AS airport_id, departure_date AS date_id, count(*) AS seats
    FROM {FLIGHTS} GROUP BY ALL
)
SELECT airport_id, date_id, airport_name, ifnull(outbound.seats, 0) AS outbound_seats,
       ifnull(inbound.seats, 0) AS inbound_seats, ifnull(flights, 0) AS outbound_flights
FROM outbound FULL JOIN inbound USING (airport_id, date_id) LEFT JOIN airports USING (airport_id)
WHERE airport_id IS NOT NULL AND date_id {IN_CALENDAR}
"""

AIRCRAFT_UTILISATION_SQL = f"""
WITH timed AS (
    SELECT *, {minutes("flight_duration")} AS minutes
    FROM {UNIQUE_FLIGHTS} WHERE departure_date IS NOT NULL
),
departures AS (
    SELECT aircraft_id, flight_number, departure_date, count(*) AS n, max(minutes) AS minutes
    FROM timed GROUP BY ALL
)
SELECT aircraft_id, {month("departure_date")} AS month, aircraft_name, count(*) AS departures,
       {total("n")} AS seats, {total("minutes")} AS flying_minutes,
       count(*) - count(minutes) AS untimed_departures
FROM departures JOIN aircrafts USING (aircraft_id) GROUP BY 1, 2, 3
"""

DESTINATION_AFFINITY_SQL = """
WITH visits AS (
    SELECT customer_id, airport_dst, count(*) OVER (PARTITION BY airport_dst) AS visitors
    FROM (SELECT DISTINCT customer_id, airport_dst FROM flight_bookings)
    WHERE customer_id IS NOT NULL AND airport_dst IS NOT NULL
)
SELECT a.airport_dst AS airport_a, b.airport_dst AS airport_b, count(*) AS shared_customers,
       a.visitors AS customers_a, b.visitors AS customers_b,
       count(*) * (SELECT count(DISTINCT customer_id) FROM visits) / (a.visitors * b.visitors)
           AS lift
FROM visits a JOIN visits b ON a.customer_id = b.customer_id AND a.airport_dst < b.airport_dst
GROUP BY airport_a, airport_b, customers_a, customers_b HAVING shared_customers >= 2
"""

HOTEL_NIGHTLY_OCCUPANCY_SQL = f"""
SELECT hotel_id, night, count(*) AS rooms, count(*) FILTER (night = check_in_date) AS arrivals,
       sum(greatest(ifnull(price, 0), 0) / (check_out_date - check_in_date)) AS revenue
FROM (
    SELECT *, unnest(range(check_in_date, least(check_out_date, DATE '2025-01-12'), INTERVAL 1 DAY))
                  ::DATE AS night
    FROM {UNIQUE_STAYS} WHERE hotel_id IS NOT NULL AND check_out_date > check_in_date
)
WHERE night {IN_CALENDAR} GROUP BY hotel_id, night
"""

HOTEL_CITY_RANKING_SQL = f"""
SELECT *, revenue / nullif(nights, 0) AS nightly_rate,
       sum(revenue) OVER peers / nullif(sum(nights) OVER peers, 0) AS city_rate,
       rank() OVER (peers ORDER BY revenue DESC) AS city_rank
FROM (
    SELECT h.hotel_id, country, city, hotel_score, count(trip_id) AS stays,
           {total("check_out_date - check_in_date")} AS nights, {total("price")} AS revenue
    FROM hotel h
    LEFT JOIN {UNIQUE_STAYS} s
           ON s.hotel_id = h.hotel_id AND price IS NOT NULL AND check_out_date > check_in_date
    GROUP BY 1, 2, 3, 4
)
WINDOW peers AS (PARTITION BY country, city)
"""

HOTEL_RATES_BY_SCORE_SQL = f"""
WITH stays AS (
    SELECT *, check_out_date - check_in_date AS n FROM {UNIQUE_STAYS}
    WHERE hotel_id IS NOT NULL AND price > 0 AND n > 0
),
plain_rates AS (
    SELECT hotel_id, sum(price) / sum(n) AS plain_rate
    FROM stays WHERE NOT breakfast_included GROUP BY hotel_id
)
SELECT floor(CASE WHEN hotel_score BETWEEN 1 AND 10 THEN hotel_score END)::INT AS score_band,
       count(DISTINCT hotel_id) AS hotels, {total("n")} AS nights,
       sum(price) / nights AS nightly_rate,
       {total("n", "breakfast_included")} / nights AS breakfast_share,
       sum(price - n * plain_rate) FILTER (breakfast_included)
           / sum(n) FILTER (breakfast_included AND plain_rate IS NOT NULL) AS breakfast_premium
FROM stays LEFT JOIN plain_rates USING (hotel_id) LEFT JOIN hotel USING (hotel_id)
GROUP BY score_band
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT customer_id, count(*) FILTER (kind = 'flight') AS flight_count,
       count(*) FILTER (kind = 'hotel') AS stay_count, count(DISTINCT trip_id) AS trips,
       {total("price", "kind = 'flight'")} AS flight_spend,
       {total("price", "kind = 'hotel'")} AS hotel_spend,
       min(day) AS first_date, max(day) AS last_date, airline_id AS favourite_airline_id
FROM customers
LEFT JOIN {UNIQUE_BOOKINGS} USING (customer_id)
LEFT JOIN (
    SELECT customer_id, airline_id FROM {UNIQUE_FLIGHTS} WHERE airline_id IS NOT NULL
    GROUP BY customer_id, airline_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, airline_id) = 1
) USING (customer_id)
GROUP BY customer_id, airline_id
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH active AS (
    SELECT customer_id, day, {month("min(day) OVER (PARTITION BY customer_id)")} AS cohort_month
    FROM {BOOKINGS} WHERE customer_id IS NOT NULL AND day {IN_CALENDAR}
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM active GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, day)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM active JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""

CUSTOMER_RFM_SCORES_SQL = f"""
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY trips) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n)::INT AS spend_score
FROM (
    SELECT customer_id, (DATE '2025-01-11' - max(day))::INT AS recency_days,
           count(DISTINCT trip_id) AS trips, {total("price")} AS spend, count(*) OVER () AS n
    FROM {UNIQUE_BOOKINGS} WHERE customer_id IS NOT NULL AND day {IN_CALENDAR} GROUP BY customer_id
)
"""

CUSTOMER_TRAVEL_GAPS_SQL = f"""
SELECT *, row_number() OVER in_order AS trip_no,
       (start_date - lag(start_date) OVER in_order)::INT AS gap_days,
       (sum(spend) OVER in_order)::BIGINT AS running_spend
FROM (
    SELECT customer_id, trip_id, min(departure_date) AS start_date, {total("price")} AS spend
    FROM {UNIQUE_FLIGHTS} WHERE customer_id IS NOT NULL AND departure_date IS NOT NULL
    GROUP BY customer_id, trip_id
)
WINDOW in_order AS (PARTITION BY customer_id ORDER BY start_date, trip_id)
"""

CUSTOMER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE accounts AS (
    SELECT customer_id AS id, customer_phone_number AS phone,
           nullif({normalized_text("customer_first_name")}, '') AS first_name,
           nullif({normalized_text("customer_family_name")}, '') AS family_name,
           nullif(customer_birth_date, '') AS born
    FROM customers
),
links AS (
    SELECT a.id, b.id AS other FROM accounts a JOIN accounts b USING (phone)
    UNION
    SELECT a.id, b.id FROM accounts a JOIN accounts b USING (first_name, family_name, born)
),
reached (customer_id, id) AS (
    SELECT id, id FROM accounts
    UNION
    SELECT customer_id, other FROM reached JOIN links USING (id)
)
SELECT customer_id, min(id) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
"""

TRIP_ITINERARIES_SQL = """
WITH legs AS (
    SELECT trip_id, departure_date, departure_time, flight_number, airport_src, airport_dst,
           count(*) AS seats, sum(price) AS price,
           row_number() OVER (
               PARTITION BY trip_id
               ORDER BY departure_date, departure_time, flight_number, airport_src, airport_dst
           ) AS leg_no
    FROM (SELECT DISTINCT * FROM flight_bookings) GROUP BY 1, 2, 3, 4, 5, 6
),
flown AS (
    SELECT trip_id, list(flight_number ORDER BY leg_no) AS numbers, max(seats) AS seats,
           first(airport_src ORDER BY leg_no) AS origin,
           last(airport_dst ORDER BY leg_no) AS final_airport, sum(price) AS price
    FROM legs GROUP BY trip_id
)
SELECT trip_id, ifnull(numbers, []) AS flight_numbers, ifnull(seats, 0) AS party_size,
       origin, final_airport, origin = final_airport AS round_trip,
       stay.trip_id IS NOT NULL AS has_stay,
       (ifnull(flown.price, 0) + ifnull(stay.price, 0))::BIGINT AS total_price
FROM flown FULL JOIN (SELECT DISTINCT * FROM hotel_bookings) stay USING (trip_id)
"""

HUB_LAYOVERS_SQL = f"""
WITH legs AS (
    SELECT trip_id, airport_src, airport_dst,
           CASE WHEN departure_time < '24'
                     AND regexp_full_match(departure_time, '[0-9]{{2}}(:[0-5][0-9]){{2}}')
                THEN date_trunc('minute', departure_date + TRY_CAST(departure_time AS TIME))
           END AS departs,
           max({minutes("flight_duration")}) AS minutes
    FROM {FLIGHTS} GROUP BY ALL
),
numbered AS (
    SELECT *, rank() OVER (
        PARTITION BY trip_id ORDER BY departs, airport_src NULLS FIRST, airport_dst NULLS FIRST
    ) AS n
    FROM legs WHERE trip_id NOT IN (SELECT trip_id FROM legs WHERE departs IS NULL)
),
layovers AS (
    SELECT a.airport_dst AS airport_id, date_diff('minute', a.departs, b.departs) - a.minutes AS gap
    FROM numbered a JOIN numbered b ON b.trip_id = a.trip_id AND b.n = a.n + 1
    WHERE b.airport_src = a.airport_dst AND b.airport_dst <> a.airport_src
)
SELECT airport_id, count(*) AS connections, count(*) FILTER (gap < 0) AS impossible_connections,
       count(*) FILTER (gap >= 0 AND gap < 45) AS tight_connections,
       avg(gap) FILTER (gap >= 0) AS avg_layover_minutes
FROM layovers WHERE gap <= 1440 GROUP BY airport_id
"""

STAY_ARRIVAL_FLIGHTS_SQL = f"""
SELECT s.trip_id, f.trip_id AS flight_trip_id, f.flight_number,
       (s.check_in_date - f.departure_date)::INT AS days_before
FROM (FROM {UNIQUE_STAYS} LEFT JOIN hotel USING (hotel_id)) s
LEFT JOIN (FROM {FLIGHTS} JOIN airports ON airport_id = airport_dst) f
       ON f.customer_id = s.customer_id AND {normalized_text("f.city")} = {normalized_text("s.city")}
      AND f.departure_date BETWEEN s.check_in_date - 2 AND s.check_in_date
QUALIFY row_number() OVER (
    PARTITION BY s.trip_id
    ORDER BY f.trip_id <> s.trip_id, f.departure_date DESC, f.trip_id, f.flight_number
) = 1
"""

HOTEL_ATTACH_RATES_SQL = f"""
SELECT month, is_premium, count(*) AS trips, count(s.trip_id) AS trips_with_stay,
       trips_with_stay / trips AS attach_rate, {total("price")} AS stay_revenue
FROM (
    SELECT trip_id, {month("min(departure_date)")} AS month,
           count(*) FILTER (
               {normalized_text("travel_class")} IN ('premium economy', 'business', 'first')
           ) > 0 AS is_premium
    FROM {FLIGHTS} WHERE departure_date {IN_CALENDAR} GROUP BY trip_id
) t
LEFT JOIN {UNIQUE_STAYS} s ON t.trip_id = s.trip_id
GROUP BY month, is_premium
"""

AIRLINE_CANCELLATION_RATES_SQL = f"""
SELECT f.airline_id, count(*) AS bookings,
       count(*) FILTER (change_kind <> 'delete') AS amended,
       count(*) FILTER (change_kind = 'delete') AS cancelled,
       cancelled / bookings AS cancellation_rate,
       {total("f.price", "change_kind = 'delete'")} AS cancelled_revenue,
       {total("c.price - f.price", "change_kind <> 'delete'")} AS repriced_revenue
FROM {UNIQUE_FLIGHTS} f LEFT JOIN {LATEST_CHANGES} c USING (trip_id, flight_number, seat_number)
GROUP BY f.airline_id
"""

BOOKING_LEAD_TIMES_SQL = f"""
WITH inserts AS (
    SELECT {normalized_text("travel_class")} AS travel_class, price,
           {day("departure_date")} - changed_at::DATE AS days_ahead
    FROM (SELECT DISTINCT * FROM flight_changes WHERE change_kind = 'insert')
)
SELECT *, bookings / sum(bookings) OVER (PARTITION BY travel_class) AS class_share
FROM (
    SELECT travel_class,
           list_max([n FOR n IN [0, 3, 7, 14, 30, 60, 90] IF n <= days_ahead]) AS min_days_ahead,
           count(*) AS bookings, avg(price) AS avg_price
    FROM inserts WHERE days_ahead IS NOT NULL GROUP BY 1, 2
)
"""

FLIGHT_SALES_BY_COUNTRY_AS_OF_SQL = f"""
SELECT {month("departure_date")} AS month, customer_country,
       count(*) AS bookings, {total("price")} AS revenue
FROM {FLIGHTS} f
ASOF LEFT JOIN customer_extracts e
  ON f.customer_id = e.customer_id AND departure_date >= extract_date
WHERE departure_date IS NOT NULL GROUP BY 1, 2
"""

HOTEL_STAYS_AS_OF_SQL = f"""
SELECT trip_id, s.hotel_id, check_in_date, extract_date AS version_date, city, country, hotel_score
FROM {UNIQUE_STAYS} s
ASOF LEFT JOIN {HOTEL_VERSIONS} v ON s.hotel_id = v.hotel_id AND check_in_date >= extract_date
"""

CUSTOMER_COUNTRY_MOVES_SQL = f"""
SELECT later.extract_date, earlier.customer_country AS from_country,
       later.customer_country AS to_country, count(*) AS moves,
       avg(later.extract_date - earlier.extract_date) AS avg_days_before
FROM {CUSTOMER_VERSIONS} earlier
JOIN {CUSTOMER_VERSIONS} later
  ON later.customer_id = earlier.customer_id AND later.extract_date = earlier.next_date
GROUP BY 1, 2, 3
"""
