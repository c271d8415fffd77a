"""Calendar and local time settings for the warehouse.

Jobs never read the system clock. All timestamps are derived from the run date, so reruns
write identical rows.
"""

from __future__ import annotations

from datetime import date, datetime, time
from zoneinfo import ZoneInfo

CALENDAR_START = date(2010, 1, 1)
DEFAULT_RUN_DATE = date(2025, 1, 11)

WAREHOUSE_ZONE = ZoneInfo("Asia/Jakarta")
BUILD_TIME = time(4, 0)
SNAPSHOT_TIME = time(5, 0)


def to_local_time(instant: datetime) -> datetime:
    """Convert a timezone-aware datetime to a naive datetime in the warehouse time zone."""
    if instant.tzinfo is None:
        raise ValueError("an instant needs a time zone")
    return instant.astimezone(WAREHOUSE_ZONE).replace(tzinfo=None)


def build_time(run_date: date) -> datetime:
    """Return the local audit timestamp for the models built on a run date."""
    return datetime.combine(run_date, BUILD_TIME)
