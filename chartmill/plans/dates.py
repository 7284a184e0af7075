"""Default publish and comparison dates for single-call queries; callers can override them."""

import datetime as dt

RUN_DATE = dt.date(2025, 1, 6)
EARLIER_RUN_DATE = dt.date(2024, 10, 1)
MERGE_FROM_DATE = dt.date(2024, 9, 1)


def today_utc() -> dt.date:
    """Return the current date in UTC."""
    return dt.datetime.now(dt.timezone.utc).date()
