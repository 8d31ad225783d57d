"""Visit timeline repair: names fixed, missing times filled in order, ends clamped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldflow.functions import fix_crew_prefix, whole_minutes_between
from fieldflow.functions.times import microseconds_between
from fieldflow.schemas import CITY_SUFFIX, OUTCOME_DONE



def one_hour() -> F.Column:
    return F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(1))


def mean_gap(lines: DataFrame) -> DataFrame:
    """Per channel: complete (requested, travel start) pairs and their mean gap in µs.

    The sum is exact (decimal) and the mean is truncated toward zero; negative
    gaps count.  ``gap_us`` is null when a channel has no complete pair.
    """
    both = F.col("requested_at").isNotNull() & F.col("travel_start").isNotNull()
    gap = microseconds_between(F.col("requested_at"), F.col("travel_start"))
    return (lines.groupBy("channel")
            .agg(F.count_if(both).alias("pairs"),
                 F.sum(F.when(both, gap.cast("decimal(38,0)"))).alias("gap_sum"))
            .select("channel", "pairs",
                    F.expr("CAST(gap_sum div pairs AS BIGINT)").alias("gap_us")))


def fix_names(lines: DataFrame, listed_cities: DataFrame, broadcast: bool = True) -> DataFrame:
    """Crew 'PIR' typo fixed, listed cities suffixed, null outcome read as done.

    ``listed_cities`` (one column, ``listed_city``) is cut from the lookup
    sheet; it is broadcast unless the caller found the sheet too large.
    """
    side = F.broadcast(listed_cities) if broadcast else listed_cities
    suffixed = lines.join(side,
                          lines["city"] == listed_cities["listed_city"], "left")
    return suffixed.select(
        *[c for c in lines.columns if c not in ("crew", "city", "outcome")],
        fix_crew_prefix(F.col("crew")).alias("crew"),
        F.when(F.col("listed_city").isNotNull(), F.concat(F.col("city"), F.lit(CITY_SUFFIX)))
         .otherwise(F.col("city")).alias("city"),
        F.coalesce(F.col("outcome"), F.lit(OUTCOME_DONE)).alias("outcome"),
    ).select(*lines.columns)


def fill_and_clamp(lines: DataFrame, gaps: DataFrame) -> DataFrame:
    """Fill missing times in order, each step seeing earlier fills, then clamp ends.

    travel_start <- requested_at + channel mean gap; travel_end <- travel_start
    + 1 h; work_start <- travel_end; work_end <- work_start + 1 h; then every
    end is the later of its start and end.  ``gaps`` has one row per channel.
    """
    joined = lines.join(F.broadcast(gaps.select("channel", "gap_us")), "channel", "left")
    filled = (joined
              .withColumn("travel_start", F.coalesce(
                  "travel_start",
                  F.timestamp_add("MICROSECOND", F.col("gap_us"), F.col("requested_at"))))
              .withColumn("travel_end", F.coalesce("travel_end", F.col("travel_start") + one_hour()))
              .withColumn("work_start", F.coalesce("work_start", "travel_end"))
              .withColumn("work_end", F.coalesce("work_end", F.col("work_start") + one_hour())))
    clamped = (filled
               .withColumn("travel_end", F.greatest("travel_start", "travel_end"))
               .withColumn("work_end", F.greatest("work_start", "work_end")))
    return clamped.withColumn(
        "response_min",
        F.coalesce(whole_minutes_between(F.col("requested_at"), F.col("travel_start")),
                   F.lit(0).cast("bigint")),
    ).select(*lines.columns, "response_min")


def repair_lines(lines: DataFrame, listed_cities: DataFrame, gaps: DataFrame,
                 broadcast: bool = True) -> DataFrame:
    """The whole repair: names, then times, then response minutes."""
    return fill_and_clamp(fix_names(lines, listed_cities, broadcast), gaps)
