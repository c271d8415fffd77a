"""Feature engineering helpers shared across models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    cos,
    datediff,
    greatest,
    least,
    lit,
    sin,
)

from tripmart.functions.dates import date_literal

DAYS_PER_YEAR = 365.25
FOURIER_ORDER = 2

# Clamp the trend to this many years from the cutoff so outlier dates can't distort the fit.
TREND_YEARS = 3.0


def calendar_features(date_col: str, cutoff: date) -> list[Column]:
    """Build trend (years from the cutoff), Fourier seasonality and one-hot weekday features."""
    years = datediff(date_col, date_literal(cutoff)) / DAYS_PER_YEAR
    fourier_terms = [
        trig_fn(2 * math.pi * harmonic * years)
        for harmonic in range(1, FOURIER_ORDER + 1)
        for trig_fn in (sin, cos)
    ]
    weekday_indicators = [F.weekday(date_col) == weekday for weekday in range(1, 7)]
    return [
        clamp(years, -TREND_YEARS, TREND_YEARS),
        *fourier_terms,
        *weekday_indicators,
    ]


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to the range ``[lower, upper]``."""
    return least(greatest(value, lit(lower)), lit(upper))


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the Spark ML ``features`` vector column, filling nulls with 0."""
    values = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    return array_to_vector(array(*values)).alias("features")
