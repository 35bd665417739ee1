"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from spikewatch.functions.text import WHITE_SPACE_CHARS

# Strict ISO calendar date: four-digit year, two-digit month and day.
ISO_DATE_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def parse_iso_date(text: Column | str) -> Column:
    """Date of a ``yyyy-MM-dd`` string after removing surrounding white space.

    NULL when the text is not a real calendar date in exactly that form
    (``07/04/2024``, ``2024/07/04``, ``''``, ``2024-05-32``, ``2024-02-30``).
    """
    c = F.col(text) if isinstance(text, str) else text
    t = F.trim(c, F.lit(WHITE_SPACE_CHARS))
    # The strict parser rejects one-digit fields and signs; the length pins four-digit years.
    return F.when(F.length(t) == 10, F.try_to_date(t, "yyyy-MM-dd"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone is."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    return year * 12 + month - 1


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``datetime.date`` or ISO text for a parameter."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip())


def as_utc_timestamp_micros(value: dt.datetime | str) -> int:
    """Microseconds since the epoch of an ISO timestamp; naive values are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_timestamp_lit(value: dt.datetime | str) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    return F.timestamp_micros(F.lit(as_utc_timestamp_micros(value)))


def month_label(year: Column, month: Column) -> Column:
    """English three-letter month and four-digit year, e.g. ``Jun 2025``."""
    return F.date_format(F.make_date(year, month, F.lit(1)), "MMM yyyy")


def shift_month(year: int, month: int, back: int) -> tuple[int, int]:
    """The calendar month ``back`` months before (year, month)."""
    idx = year * 12 + month - 1 - back
    return idx // 12, idx % 12 + 1


def last_day_of_previous_month(run_date: dt.date) -> dt.date:
    """Closing date for a run on ``run_date``: the last day of the month before."""
    return run_date.replace(day=1) - dt.timedelta(days=1)


MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def english_month_year(d: dt.date) -> str:
    """``June 2025`` for a date in June 2025, independent of the process locale."""
    return f"{MONTH_NAMES[d.month - 1]} {d.year}"


def english_long_date(d: dt.date) -> str:
    """``June 24, 2025``; the day keeps two digits, as in ``June 01, 2025``."""
    return f"{MONTH_NAMES[d.month - 1]} {d.day:02d}, {d.year}"
