"""Test the column expression helpers."""

from datetime import date, datetime, timezone
from hashlib import md5

import pytest
from pyspark.sql.functions import col

from tests.support import create_df, session_settings
from tripmart.clock import build_time, to_local_time
from tripmart.functions.dates import hour_start, parse_date
from tripmart.functions.keys import surrogate_key
from tripmart.functions.measures import rounded_mean
from tripmart.functions.text import duration_minutes, normalize_text


def evaluate(spark, schema_ddl, rows, expression):
    return (
        create_df(spark, schema_ddl, rows).select(expression).toArrow()[0].to_pylist()
    )


def assert_maps(spark, expression, cases):
    assert evaluate(spark, "text string", zip(cases), expression) == list(
        cases.values()
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-1-5",
        "2024",
        "2024-01-05 ",
        "2024-01-05\n",
        "0000-01-01",
        None,
    ]
    cases = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)}
    assert_maps(spark, parse_date("text"), cases)


def test_duration_minutes_parses_both_supported_formats(spark):
    invalid = ["2H 05M", "2h  5m", "12345 min", "125 min ", "tbd", None]
    cases = {"2h 05m": 125, "0h 90m": 90, "0125 min": 125, **dict.fromkeys(invalid)}
    assert_maps(spark, duration_minutes("text"), cases)


def test_normalize_text_trims_only_spaces_and_lowercases_unicode(spark):
    cases = {"  First ": "first", "\tЖУК": "\tжук", "ÉI": "éi", None: None}
    assert_maps(spark, normalize_text("text"), cases)


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    rows = [(7, "é"), (7, ""), (None, "a")]
    hash_inputs = ["7-é", "7-", "_dbt_utils_surrogate_key_null_-a"]
    keys = evaluate(spark, "id long, code string", rows, surrogate_key("id", "code"))
    assert keys == [md5(text.encode()).hexdigest() for text in hash_inputs]


def test_rounded_mean_rounds_half_away_from_zero(spark):
    cases = {(201, 200): 1.01, (-201, 200): -1.01, (2, 3): 0.67, (0, 0): 0.0}
    cases[1_004_999_999_999_999, 10**15] = 1.0
    mean = rounded_mean(col("total"), col("n"))
    assert evaluate(spark, "total long, n long", cases, mean) == list(cases.values())


def test_hour_start_ignores_dst_gap_in_session_timezone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        timestamps = [(datetime(2025, 3, 9, 2, 59, 59),)]
        hours = evaluate(spark, "at timestamp_ntz", timestamps, hour_start("at"))
    assert hours == [datetime(2025, 3, 9, 2)]


def test_to_local_time_converts_to_jakarta_and_rejects_naive_datetimes():
    instant = datetime(2025, 1, 10, 21, tzinfo=timezone.utc)
    assert to_local_time(instant) == build_time(date(2025, 1, 11))
    with pytest.raises(ValueError):
        to_local_time(datetime(2025, 1, 10, 21))
