"""Test that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import run_sql, get_sample_dir, to_sorted_tuples
from tripmart.analytics import queries
from tripmart.analytics.estimates import find_frequent_flyers
from tripmart.functions.crosscheck_sql import BOOKINGS, IN_CALENDAR, month


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    if request.param == "sample":
        return get_sample_dir("sf0.1")
    return request.getfixturevalue(f"{request.param}_folder")


def test_distinct_traveller_counts_are_within_five_percent(spark, folder):
    exact_sql = f"""
        SELECT level, period_start, count(*), count(DISTINCT customer_id)
        FROM (
            SELECT customer_id, unnest(['day', 'month', 'year', 'all']) AS level,
                   unnest([day, {month("day")}, make_date(year(day), 1, 1), DATE '2010-01-01'])
                       AS period_start
            FROM {BOOKINGS} WHERE customer_id IS NOT NULL AND day {IN_CALENDAR}
        )
        GROUP BY ALL
    """
    assert to_sorted_tuples(queries.approx_travellers(spark, folder)) == [
        (*period, pytest.approx(travellers, rel=0.05, abs=2))
        for *period, travellers in to_sorted_tuples(run_sql(exact_sql, folder))
    ]


def test_quantiles_are_observed_prices_within_half_percent_rank_error(spark, folder):
    exact_sql = f"""
        SELECT kind, {month("day")}, list(price ORDER BY price)
        FROM {BOOKINGS} WHERE price IS NOT NULL AND day {IN_CALENDAR} GROUP BY ALL
    """
    estimated = to_sorted_tuples(queries.approx_price_quantiles(spark, folder))
    for row, (*group, prices) in zip(
        estimated, to_sorted_tuples(run_sql(exact_sql, folder)), strict=True
    ):
        assert row[:3] == (*group, len(prices))
        for quantile, price in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert price in prices
            assert bisect_left(prices, price) <= (quantile + 0.005) * len(prices) + 1
            assert bisect_right(prices, price) >= (quantile - 0.005) * len(prices) - 1


def test_finds_all_frequent_flyers_with_counts_within_error_bound(spark, folder):
    exact_sql = """
        SELECT airline_id, customer_id, count(*),
               sum(count(*)) OVER (PARTITION BY airline_id)::BIGINT
        FROM flight_bookings WHERE airline_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2
    """
    exact = {row[:2]: row[2:] for row in to_sorted_tuples(run_sql(exact_sql, folder))}
    estimated = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(queries.approx_frequent_flyers(spark, folder))
    }
    assert {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    } <= estimated.keys()
    for key, estimated_counts in estimated.items():
        count, total = exact[key]
        assert count >= 0.005 * total
        assert estimated_counts == (pytest.approx(count, abs=0.005 * total), total)


def test_finds_one_percent_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    customer_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END"
    )
    flights = spark.range(500_000).selectExpr(
        "1L AS airline_id", f"{customer_expr} AS customer_id"
    )
    assert to_sorted_tuples(find_frequent_flyers(flights)) == [
        (1, -1, pytest.approx(5000, abs=2500), 500_000)
    ]
