"""Timestamp parsing and calendar arithmetic on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldflow.functions.text import strip_space

ISO_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"  # yyyy-MM-dd HH:mm:ss
DMY_PATTERN = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"  # dd/MM/yyyy HH:mm


def parse_iso(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' (already stripped) to timestamp_ntz; null if invalid."""
    return F.when(text.rlike(ISO_PATTERN), F.substring(text, 1, 19).try_cast("timestamp_ntz"))


def parse_dmy(text: Column) -> Column:
    """'dd/MM/yyyy HH:mm' (already stripped) to timestamp_ntz with seconds 0."""
    day_last = F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"),
                        F.substring(text, 1, 2), F.substring(text, 11, 6))
    return F.when(text.rlike(DMY_PATTERN), day_last.try_cast("timestamp_ntz"))


def parse_feed_time(raw: Column) -> Column:
    """Feed time text to timestamp_ntz: ISO with seconds, or day-first without.

    Surrounding white space is ignored; any other text, impossible dates and
    null give null.  No session time zone is involved.
    """
    text = strip_space(raw)
    return F.coalesce(parse_iso(text), parse_dmy(text))


def microseconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def minutes_between(start: Column, end: Column) -> Column:
    """Fractional minutes from ``start`` to ``end``."""
    return microseconds_between(start, end) / F.lit(60_000_000.0)


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", start, end)


def day_bucket(ts: Column) -> Column:
    return F.to_date(ts)


def month_bucket(ts: Column) -> Column:
    """First day of the month of ``ts``."""
    return F.trunc(F.to_date(ts), "month")


def weekday_monday0(ts: Column) -> Column:
    """Day of week, Monday 0 to Sunday 6."""
    return F.weekday(ts)


def calendar_month(ts: Column) -> Column:
    return F.month(ts)


def add_months_keep_time(ts: Column, months: int) -> Column:
    """Calendar months added, day clamped to the month's end, time of day kept."""
    return ts + F.make_interval(F.lit(0), F.lit(months))


def quarter_ordinal(ts: Column) -> Column:
    """Quarters since 1970 Q1: (year - 1970) * 4 + quarter - 1."""
    return (F.year(ts) - 1970) * 4 + F.quarter(ts) - 1


def round_half_even_or(c: Column, default: int = -1) -> Column:
    """Round half to even to a whole number; null becomes ``default``."""
    return F.coalesce(F.bround(c, 0).try_cast("bigint"), F.lit(default).cast("bigint"))
