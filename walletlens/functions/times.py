"""UTC time arithmetic on ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

HOUR_SECONDS = 3600
DAY_SECONDS = 86400

_EPOCH = datetime(1970, 1, 1)


def as_utc(moment: date | datetime) -> datetime:
    """Convert to a naive UTC datetime. Dates map to midnight, and naive datetimes are assumed to be UTC."""
    if not isinstance(moment, datetime):
        return datetime.combine(moment, time())
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def unix_seconds(moment: date | datetime) -> int:
    """Convert a date or datetime to Unix seconds, rounding down."""
    return (as_utc(moment) - _EPOCH) // timedelta(seconds=1)


def time_literal(moment: date | datetime) -> str:
    return f"TIMESTAMP_NTZ'{as_utc(moment).isoformat(sep=' ')}'"


def from_epoch(seconds: str) -> str:
    """Convert Unix seconds to a timestamp, or return null outside the years 1 to 9999."""
    in_range = f"{seconds} >= {unix_seconds(datetime.min)} AND {seconds} <= {unix_seconds(datetime.max)}"
    return (
        f"IF({in_range}, timestampadd(SECOND, {seconds}, {time_literal(_EPOCH)}), NULL)"
    )


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed whole seconds. ``timestampdiff`` would shift times in the session time zone's DST gap."""
    return f"CAST({end} - {start} AS BIGINT)"


def to_epoch(moment: str) -> str:
    return seconds_between(time_literal(_EPOCH), moment)


def whole_days_between(start: str, end: str) -> str:
    """Count elapsed 24-hour periods, rounding down: two minutes across midnight is 0, and minus one second is -1."""
    return f"floor({seconds_between(start, end)} / {DAY_SECONDS})"


def time_bucket(moment: str, bucket_seconds: int) -> str:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    return f"floor({to_epoch(moment)} / {bucket_seconds})"


def format_day(moment: str) -> str:
    """Format a timestamp as a day, such as ``2023-04-09``, or ``unknown`` if null."""
    return f"coalesce(CAST(CAST({moment} AS DATE) AS STRING), 'unknown')"


def format_month(moment: str) -> str:
    """Format a timestamp as a month, such as ``2023-04``, or ``unknown`` if null."""
    return f"coalesce(left(CAST(CAST({moment} AS DATE) AS STRING), 7), 'unknown')"
