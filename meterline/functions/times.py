"""Time expressions: parsing the API's two time texts, 30-minute buckets, day bounds.

All of them are Catalyst column expressions over ``timestamp_ntz`` values, so they
run inside whole-stage code generation and never depend on the session zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.functions.numbers import WHITESPACE

STEP_MINUTES = 30

# Month abbreviations accepted in the display time text, matched case-sensitively.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# yyyy-M-dTH:m:s with a four-digit year and one- or two-digit other fields, nothing else.
# There is no year 0000.
_ISO_PATTERN = r"^(?!0000)(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})\z"
_ISO_FORMAT = "yyyy-M-d'T'H:m:s"
_DAY_PATTERN = r"^\d{1,2}\z"
_YEAR_PATTERN = r"^(?!0000)\d{4}\z"
_CLOCK_PATTERN = r"^(\d{1,2}):(\d{1,2})\z"
_WORD_PATTERN = f"[^{WHITESPACE}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _checked_timestamp(year, month, day, hour, minute, second) -> Column:
    """A wall-clock timestamp from integer parts, null unless it is a real date and time."""
    in_range = (
        month.between(1, 12) & day.between(1, 31)
        & hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59)
    )
    ts = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return F.when(in_range, ts)


def parse_iso_time(text) -> Column:
    """``yyyy-M-d'T'H:m:s`` strictly: no fraction, zone or space, and a real date.

    Returns null for anything else (including null or empty text). The pattern
    fixes the shape (a four-digit year, one or two digits elsewhere); the
    ``try_`` parse rejects dates and times that do not exist, so the zone-free
    parse to ``timestamp_ntz`` only ever sees valid text. Each step is a single
    pass over the text, which matters because the optimizer copies this
    expression into the filter that drops items without a time.
    """
    t = _col(text)
    fmt = F.lit(_ISO_FORMAT)
    valid = t.rlike(_ISO_PATTERN) & F.try_to_timestamp(t, fmt).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(t, fmt))


def parse_display_time(text) -> Column:
    """The display form ``d Mon yyyy H:mm``: exactly four white-space separated parts.

    The month must be one of :data:`MONTHS` exactly; seconds are zero.
    """
    parts = F.regexp_extract_all(_col(text), F.lit(_WORD_PATTERN), 0)
    day, mon, year, clock = (F.get(parts, i) for i in range(4))
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), mon).cast("int")
    ok = (
        (F.size(parts) == 4)
        & day.rlike(_DAY_PATTERN) & year.rlike(_YEAR_PATTERN) & clock.rlike(_CLOCK_PATTERN)
        & (month_no > 0)
    )
    hour = F.regexp_extract(clock, _CLOCK_PATTERN, 1).try_cast("int")
    minute = F.regexp_extract(clock, _CLOCK_PATTERN, 2).try_cast("int")
    return F.when(
        ok,
        _checked_timestamp(year.try_cast("int"), month_no, day.try_cast("int"), hour, minute,
                           F.lit(0).cast("decimal(8,6)")),
    )


def reading_time(main_text, display_text) -> Column:
    """The time of an API item: the main text, else the display text.

    The display text is tried only when the main text is present and non-empty but
    does not parse; a null or empty main text gives null whatever the display holds.
    """
    main = _col(main_text)
    iso = parse_iso_time(main)
    fallback = F.when(main.isNotNull() & (F.length(main) > 0), parse_display_time(display_text))
    return F.coalesce(iso, fallback)


def time_bucket(ts, minutes: int = STEP_MINUTES) -> Column:
    """Floor a timestamp to its bucket: seconds dropped, minutes floored to a multiple."""
    t = _col(ts)
    minute = F.minute(t)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
        minute - minute % F.lit(minutes), F.lit(0),
    )


def day_of(ts) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def day_start(day) -> Column:
    """Midnight at the start of a date, as ``timestamp_ntz``."""
    return _col(day).cast("timestamp_ntz")


def day_end(day) -> Column:
    """Midnight at the start of the next date (the exclusive end of the day)."""
    return F.date_add(_col(day), 1).cast("timestamp_ntz")


def step_interval(minutes: int = STEP_MINUTES) -> Column:
    return F.expr(f"INTERVAL {int(minutes)} MINUTES")


def is_aligned(instant: _dt.datetime, minutes: int = STEP_MINUTES) -> bool:
    """Whether a Python datetime sits exactly on a bucket boundary."""
    return instant.second == 0 and instant.microsecond == 0 and instant.minute % minutes == 0


def as_datetime(value) -> _dt.datetime:
    """Accept a date, datetime or ISO text and return a naive datetime."""
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def day_literal(value) -> Column:
    """A ``date`` literal, built from ISO text so that every year from 1 on is exact."""
    return F.lit(as_date(value).isoformat()).cast("date")


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal, built from ISO text so no time zone is involved."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")
