"""Daily city KPIs over streamed extracts, closed by an event-time watermark."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldflow.operators.repair import fix_names
from fieldflow.schemas import OUTCOME_FAILED
from fieldflow.streaming.ingest import stream_lines

DEFAULT_LATENESS = "7 days"


def daily_city_kpis(lines: DataFrame, listed_cities: DataFrame,
                    lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Lines, failed lines and failure rate per channel, city and visit day.

    A line's event time is its travel start, or its request time when the
    travel start is missing; lines with neither cannot be placed and are left
    out.  A day closes once the watermark (latest event time seen minus
    ``lateness``) passes its end; lines arriving for a closed day are dropped.
    """
    fixed = fix_names(lines, listed_cities)
    # Watermarks need instants: read the zone-less time as UTC, without the session zone.
    local = F.coalesce("travel_start", "requested_at")
    instant = F.timestamp_micros(F.timestamp_diff(
        "MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), local))
    timed = fixed.withColumn("event_time", instant).where(F.col("event_time").isNotNull())
    agg = (timed.withWatermark("event_time", lateness)
           .groupBy(F.window("event_time", "1 day").alias("w"), "channel", "city")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.count_if(F.col("outcome") == F.lit(OUTCOME_FAILED)).alias("failed_lines")))
    day = F.date_add(F.lit(dt.date(1970, 1, 1)),
                     F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int"))
    return agg.select("channel", "city", day.alias("day"), "lines",
                      "failed_lines", (F.col("failed_lines") / F.col("lines")).alias("failure_rate"))


def start_daily_city_kpis(spark: SparkSession, landing: dict[str, str], listed_cities: DataFrame,
                          sink: str, checkpoint: str, lateness: str = DEFAULT_LATENESS,
                          available_now: bool = True,
                          max_files_per_trigger: int = 8) -> StreamingQuery:
    """Append each closed day's KPIs to a Parquet table, exactly once across restarts."""
    kpis = daily_city_kpis(stream_lines(spark, landing, max_files_per_trigger), listed_cities,
                           lateness)
    writer = (kpis.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start(sink)
