"""Distinct-order counts per crew and per city, and attaching them to lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldflow.functions import day_bucket, month_bucket
from fieldflow.schemas import OUTCOME_FAILED

# Count tables of up to so many rows, about 100 bytes each, are broadcast to the lines.
MAX_BROADCAST_COUNTS = 1_500_000


def _periods(ts: str) -> F.Column:
    """Both grains of a timestamp as rows: ('day', date) and ('month', first day)."""
    return F.inline(F.array(
        F.struct(F.lit("day").alias("grain"), day_bucket(F.col(ts)).alias("period")),
        F.struct(F.lit("month").alias("grain"), month_bucket(F.col(ts)).alias("period")),
    ))


def distinct_orders_by(lines: DataFrame, key: str, value_name: str) -> DataFrame:
    """Distinct non-null order numbers per (channel, key, grain, period).

    Each line fans out to its day and month once, so both grains come from a
    single aggregation.  Spark plans the distinct count as a partial
    aggregation on (group, order) first, which spreads a hot crew or city over
    many tasks before the final count.
    """
    return (lines.where(F.col(key).isNotNull() & F.col("travel_start").isNotNull())
            .select("channel", key, "order_no", _periods("travel_start"))
            .groupBy("channel", key, "grain", "period")
            .agg(F.count_distinct("order_no").alias(value_name)))


def crew_workload(repaired: DataFrame) -> DataFrame:
    """Distinct orders each crew started per day and per month, per channel."""
    return distinct_orders_by(repaired, "crew", "orders")


def city_failures(repaired: DataFrame, failed_label: str = OUTCOME_FAILED) -> DataFrame:
    """Distinct failed orders per city and day / month of travel start, per channel."""
    failed = repaired.where(F.col("outcome") == F.lit(failed_label))
    return distinct_orders_by(failed, "city", "failed_orders")


def _day_with_month(counts: DataFrame, key: str, value: str, day_name: str,
                    month_name: str) -> DataFrame:
    """Day rows of ``counts`` widened with their month's value."""
    day = (counts.where(F.col("grain") == "day")
           .select("channel", key, F.col("period").alias("_day"), F.col(value).alias(day_name)))
    month = (counts.where(F.col("grain") == "month")
             .select("channel", key, F.col("period").alias("_month"),
                     F.col(value).alias(month_name)))
    return (day.withColumn("_month", F.trunc("_day", "month"))
            .join(month, ["channel", key, "_month"], "left")
            .drop("_month"))


def counts_are_small(*counts: DataFrame, max_rows: int = MAX_BROADCAST_COUNTS) -> bool:
    """Whether each count table is small enough to broadcast; reads at most ``max_rows + 1`` rows of it."""
    return all(table.limit(max_rows + 1).count() <= max_rows for table in counts)


def _broadcast_counts(lines: DataFrame, workload: DataFrame, failures: DataFrame) -> DataFrame:
    """``attach_counts`` without moving a line: the four small count tables go to the lines."""
    out = lines.withColumns({"_day": day_bucket(F.col("travel_start")),
                             "_month": month_bucket(F.col("travel_start"))})
    for counts, key, value, prefix in ((workload, "crew", "orders", "crew_orders"),
                                       (failures, "city", "failed_orders", "city_failed")):
        for grain in ("month", "day"):
            own = counts.where(F.col("grain") == grain).select(
                "channel", key, F.col("period").alias(f"_{grain}"), F.col(value).alias(f"{prefix}_{grain}"))
            out = out.join(F.broadcast(own), ["channel", key, f"_{grain}"], "left")
    zero = F.lit(0).cast("bigint")
    return out.withColumns({c: F.coalesce(c, zero) for c in ("city_failed_month", "city_failed_day")}).select(
        *lines.columns, "crew_orders_day", "crew_orders_month", "city_failed_month", "city_failed_day")


def attach_counts(lines: DataFrame, workload: DataFrame, failures: DataFrame,
                  broadcast: bool = False) -> DataFrame:
    """Add crew_orders_month/day and city_failed_month/day to every line.

    Crew counts are null when crew or travel start is null; city counts are 0
    without a matching group.  Tables that ``counts_are_small`` has measured are
    broadcast.  Otherwise each side is first narrowed to one row per (channel,
    key, day) holding both grains, so the lines meet each count table in a
    single join.
    """
    if broadcast:
        return _broadcast_counts(lines, workload, failures)
    crew_counts = _day_with_month(workload, "crew", "orders",
                                  "crew_orders_day", "crew_orders_month")
    with_day = lines.withColumn("_day", day_bucket(F.col("travel_start")))
    city_days = (with_day.where(F.col("city").isNotNull() & F.col("_day").isNotNull())
                 .select("channel", "city", "_day").distinct())
    fail_day = (failures.where(F.col("grain") == "day")
                .select("channel", "city", F.col("period").alias("_day"),
                        F.col("failed_orders").alias("city_failed_day")))
    fail_month = (failures.where(F.col("grain") == "month")
                  .select("channel", "city", F.col("period").alias("_month"),
                          F.col("failed_orders").alias("city_failed_month")))
    city_counts = (city_days.withColumn("_month", F.trunc("_day", "month"))
                   .join(fail_day, ["channel", "city", "_day"], "left")
                   .join(fail_month, ["channel", "city", "_month"], "left")
                   .drop("_month"))
    zero = F.lit(0).cast("bigint")
    return (with_day
            .join(crew_counts, ["channel", "crew", "_day"], "left")
            .join(city_counts, ["channel", "city", "_day"], "left")
            .withColumn("city_failed_month", F.coalesce("city_failed_month", zero))
            .withColumn("city_failed_day", F.coalesce("city_failed_day", zero))
            .drop("_day"))
