"""Model features: durations, caps, calendar parts, quarters and the horizon flag."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldflow.functions import (
    add_months_keep_time,
    calendar_month,
    minutes_between,
    quarter_ordinal,
    weekday_monday0,
)
from fieldflow.schemas import RESPONSE_CAPS, TRAVEL_CAP_MIN


def response_cap(channel_id: F.Column | None = None) -> F.Column:
    """The response-time cap of a channel id; null for any other channel."""
    channel_id = F.col("channel_id") if channel_id is None else channel_id
    cap = None
    for cid, minutes in RESPONSE_CAPS.items():
        cap = (F.when(channel_id == cid, F.lit(minutes)) if cap is None
               else cap.when(channel_id == cid, F.lit(minutes)))
    return cap.cast("bigint")


def add_durations(df: DataFrame) -> DataFrame:
    """Fractional service, work and travel minutes."""
    return df.withColumns({
        "service_min": minutes_between(F.col("travel_start"), F.col("work_end")),
        "work_min": minutes_between(F.col("work_start"), F.col("work_end")),
        "travel_min": minutes_between(F.col("travel_start"), F.col("travel_end")),
    })


def within_caps(df: DataFrame, travel_cap: int = TRAVEL_CAP_MIN) -> DataFrame:
    """Response within its channel's cap (negatives stay) and travel within ``travel_cap``.

    Nulls and other channels fail the comparison and go.  One predicate, so the
    two channel conditions cost a single pass.
    """
    return df.where((F.col("response_min") <= response_cap()) & (F.col("travel_min") <= travel_cap))


def horizon_limit(as_of: dt.date, months_ahead: int = 3) -> int:
    """Quarter ordinal of ``as_of`` shifted by ``months_ahead`` calendar months."""
    month0 = as_of.year * 12 + (as_of.month - 1) + months_ahead
    year, month = divmod(month0, 12)
    return (year - 1970) * 4 + month // 3


def shifted_month(month: F.Column, months_ahead: int, wrap: bool = False) -> F.Column:
    """Month number plus ``months_ahead``: unwrapped (11 + 3 = 14) or wrapped (2)."""
    if wrap:
        return (F.pmod(month + months_ahead - 1, F.lit(12)) + 1).cast("int")
    return (month + months_ahead).cast("int")


def add_calendar(df: DataFrame, as_of: dt.date, months_ahead: int = 3,
                 wrap_months: bool = False) -> DataFrame:
    """Weekday and month parts, the shifted quarter, the future month, the horizon.

    The future month is left unwrapped (4 to 15) unless ``wrap_months``.
    """
    future_quarter = quarter_ordinal(add_months_keep_time(F.col("requested_at"), months_ahead))
    return df.withColumns({
        "travel_end_weekday": weekday_monday0(F.col("travel_end")),
        "travel_end_month": calendar_month(F.col("travel_end")),
        "travel_start_weekday": weekday_monday0(F.col("travel_start")),
        "travel_start_month": calendar_month(F.col("travel_start")),
        "request_weekday": weekday_monday0(F.col("requested_at")),
        "request_month": calendar_month(F.col("requested_at")),
        "future_quarter": future_quarter.cast("int"),
    }).withColumns({
        "future_month": shifted_month(F.col("request_month"), months_ahead, wrap_months),
        "in_horizon": F.coalesce(F.col("future_quarter") <= horizon_limit(as_of, months_ahead),
                                 F.lit(False)),
    })


def training_features(unified: DataFrame, as_of: dt.date) -> DataFrame:
    """Unified orders within the caps, with durations and calendar features."""
    return add_calendar(within_caps(add_durations(unified)), as_of)


def exact_median(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Per group of ``keys``: ``rows`` with a value and their exact median as ``name``.

    Counts per distinct value are summed up in order until half of the rows are
    passed.  A large group is counted by many tasks, and what is sorted is its
    distinct values, which can go to disk.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    passed = counts.withColumns({"_all": F.sum("_n").over(group), "_passed": F.sum("_n").over(
        group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))})
    middle = (F.min(F.when(2 * F.col("_passed") >= F.col("_all"), F.col(value)))
              + F.min(F.when(2 * F.col("_passed") > F.col("_all"), F.col(value)))) / 2
    return passed.groupBy(*keys).agg(F.sum("_n").alias("rows"), middle.alias(name))
