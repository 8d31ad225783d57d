"""Repair, counts, lookups and the unified table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldflow.functions import month_bucket
from fieldflow.functions.times import minutes_between
from fieldflow.operators.repair import repair_lines
from fieldflow.plans.context import WorkOrderRun
from fieldflow.plans.expected_sql import (
    DIMENSIONS,
    ENRICH_CTES,
    FAILURES,
    PARSED_LINES,
    RAW_LINES,
    TIMES,
    WITH_REPAIRED,
    WITH_UNIFIED,
    WORKLOAD,
    repair_ctes,
    time_sql,
)
from fieldflow.schemas import (
    COMMERCIAL,
    EMERGENCY,
    UNIFIED_COLUMNS,
    UNIFIED_EXPORT_NAMES,
)
from fieldflow.sources.csv_io import read_csv, write_csv
from fieldflow.sources.feeds import feed_paths, read_lines
from fieldflow.sources.lookup import listed_city_names

REPAIRED_COLUMNS = ["channel", "crew", "order_ref", "order_no", "city", "order_type",
                    "order_subtype", "outcome", *TIMES, "source_file", "loaded_at", "response_min"]


def visit_timeline_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line repaired: names fixed, times filled in order, ends clamped, response minutes."""
    return WorkOrderRun(spark, data_dir).repaired.select(*REPAIRED_COLUMNS)


VISIT_TIMELINE_REPAIR_SQL = f"{WITH_REPAIRED} SELECT {', '.join(REPAIRED_COLUMNS)} FROM repaired"


def crew_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders each crew started per day and per month, per feed."""
    return WorkOrderRun(spark, data_dir).workload


CREW_WORKLOAD_SQL = f"{WITH_REPAIRED} {WORKLOAD}"


def city_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct failed orders per city by day and by month of travel start, per feed."""
    return WorkOrderRun(spark, data_dir).failures


CITY_FAILURES_SQL = f"{WITH_REPAIRED} {FAILURES}"


def crew_month_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crew known to the lookup and month: distinct orders, lines and mean response minutes."""
    run = WorkOrderRun(spark, data_dir)
    crews = run.dims.where(F.col("dimension") == "crew").select(F.col("label").alias("crew"))
    known = run.repaired.join(F.broadcast(crews) if run.broadcast_dims else crews,
                              "crew", "left_semi")
    return (known.where(F.col("travel_start").isNotNull())
            .groupBy("channel", "crew", month_bucket(F.col("travel_start")).alias("month"))
            .agg(F.count_distinct("order_no").alias("orders"),
                 F.count(F.lit(1)).alias("lines"),
                 F.avg("response_min").alias("mean_response_min")))


CREW_MONTH_RESPONSE_SQL = f"""
{WITH_REPAIRED}, dims AS ({DIMENSIONS})
SELECT channel, crew, CAST(date_trunc('month', travel_start) AS DATE) AS month,
       CAST(count(DISTINCT order_no) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines,
       avg(response_min) AS mean_response_min
FROM repaired
WHERE travel_start IS NOT NULL
  AND crew IN (SELECT label FROM dims WHERE dimension = 'crew')
GROUP BY ALL
"""


def _one_feed(spark: SparkSession, data_dir: str, channel: str) -> WorkOrderRun:
    """A run over one channel; gaps and counts are per channel, so the other feed is not read."""
    return WorkOrderRun(spark, data_dir, paths={channel: feed_paths(data_dir)[channel]})


def commercial_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commercial feed's enriched table, written (replacing earlier output) and read back."""
    return _one_feed(spark, data_dir, COMMERCIAL).write_enriched(COMMERCIAL)


COMMERCIAL_ENRICH_SQL = f"{WITH_REPAIRED},\n{ENRICH_CTES} SELECT * FROM commercial_enriched"


def emergency_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """The emergency feed's enriched table, written (replacing earlier output) and read back."""
    return _one_feed(spark, data_dir, EMERGENCY).write_enriched(EMERGENCY)


EMERGENCY_ENRICH_SQL = f"{WITH_REPAIRED},\n{ENRICH_CTES} SELECT * FROM emergency_enriched"


def unified_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both enriched feeds in the 23-column unified table, written and read back."""
    return WorkOrderRun(spark, data_dir).write_unified()


UNIFIED_ORDERS_SQL = f"{WITH_UNIFIED} SELECT * FROM unified"


def unified_orders_of(spark: SparkSession, commercial_path: str | None, emergency_path: str | None,
                      lookup_path: str, out_dir: str,
                      optional: frozenset = frozenset()) -> DataFrame:
    """The unified table from explicit feed paths.

    A feed named in ``optional`` whose path is absent reads as empty, so the
    other feed's rows come through alone; an absent feed that is not optional
    fails the job before any row is read.
    """
    paths = {}
    if commercial_path:
        paths[COMMERCIAL] = commercial_path
    if emergency_path:
        paths[EMERGENCY] = emergency_path
    run = WorkOrderRun(spark, "", paths=paths, optional=optional, lookup_path=lookup_path,
                       out_dir=out_dir)
    return run.write_unified()


def timeline_anomaly_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and request month: missing starts, inverted intervals, odd waits and long trips.

    Flags on the parsed times are set before the repair, which passes them
    through, so one pass yields parsed and repaired measures together.
    """
    run = WorkOrderRun(spark, data_dir)

    def both(a: str, b: str) -> F.Column:
        return F.col(a).isNotNull() & F.col(b).isNotNull()

    flagged = run.lines.withColumns({
        "_null_start": F.col("travel_start").isNull(),
        "_travel_inv": both("travel_start", "travel_end") & (F.col("travel_end") < F.col("travel_start")),
        "_work_inv": both("work_start", "work_end") & (F.col("work_end") < F.col("work_start")),
        "_long_trip": both("travel_start", "travel_end")
        & (minutes_between(F.col("travel_start"), F.col("travel_end")) > 120),
    })
    repaired = repair_lines(flagged, listed_city_names(run.sheet), run.gaps, run.broadcast_dims)
    return (repaired.groupBy("channel", month_bucket(F.col("requested_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if("_null_start").alias("null_travel_start"),
                 F.count_if("_travel_inv").alias("travel_inverted"),
                 F.count_if("_work_inv").alias("work_inverted"),
                 F.count_if(F.col("response_min") < 0).alias("negative_response"),
                 F.count_if(F.col("response_min") > 1440).alias("response_over_day"),
                 F.count_if("_long_trip").alias("long_trip")))


TIMELINE_ANOMALY_AUDIT_SQL = f"""
WITH parsed AS (
  SELECT *, travel_start IS NULL AS null_start,
         coalesce(travel_end < travel_start, false) AS travel_inv,
         coalesce(work_end < work_start, false) AS work_inv,
         coalesce(epoch_us(travel_end) - epoch_us(travel_start) > 7200000000, false) AS long_trip
  FROM ({PARSED_LINES})
),
{repair_ctes(", p.null_start, p.travel_inv, p.work_inv, p.long_trip")}
SELECT channel, CAST(date_trunc('month', requested_at) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE null_start) AS BIGINT) AS null_travel_start,
       CAST(count(*) FILTER (WHERE travel_inv) AS BIGINT) AS travel_inverted,
       CAST(count(*) FILTER (WHERE work_inv) AS BIGINT) AS work_inverted,
       CAST(count(*) FILTER (WHERE response_min < 0) AS BIGINT) AS negative_response,
       CAST(count(*) FILTER (WHERE response_min > 1440) AS BIGINT) AS response_over_day,
       CAST(count(*) FILTER (WHERE long_trip) AS BIGINT) AS long_trip
FROM repaired GROUP BY ALL
"""


def repeat_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders visited more than once in a feed: visits, crews, first and last travel start.

    A visit is a distinct set of raw values (source and load time aside), so
    repeats and re-deliveries count once.
    """
    run = WorkOrderRun(spark, data_dir)
    lines = read_lines(spark, run.paths, run.optional, raw_values=True)
    repaired = repair_lines(lines, listed_city_names(run.sheet), run.gaps, run.broadcast_dims)
    kept = repaired.where(F.col("order_no").isNotNull()
                          & ~((F.col("channel") == EMERGENCY) & (F.col("order_no") == 0)))
    return (kept.groupBy("channel", "order_no")
            .agg(F.count_distinct("raw_values").alias("visits"),
                 F.sort_array(F.collect_set("crew")).alias("crews"),
                 F.min("travel_start").alias("first_travel_start"),
                 F.max("travel_start").alias("last_travel_start"))
            .where(F.col("visits") >= 2))


_RAW_STRUCT = ("row(crew, order_ref, city, order_type, order_subtype, outcome, "
               "requested_at, travel_start, travel_end, work_start, work_end)")
REPEAT_VISITS_SQL = f"""
WITH raw AS (SELECT *, {_RAW_STRUCT} AS raw_values FROM ({RAW_LINES})),
parsed AS (
  SELECT channel, crew, order_ref, order_no, city, order_type, order_subtype, outcome,
         {', '.join(f'{time_sql(c)} AS {c}' for c in TIMES)},
         source_file, CAST(loaded_at AS TIMESTAMP) AS loaded_at, raw_values
  FROM raw
),
{repair_ctes(", p.raw_values")}
SELECT channel, order_no, CAST(count(DISTINCT raw_values) AS BIGINT) AS visits,
       list_sort(list(DISTINCT crew) FILTER (WHERE crew IS NOT NULL)) AS crews,
       min(travel_start) AS first_travel_start, max(travel_start) AS last_travel_start
FROM repaired
WHERE order_no IS NOT NULL AND NOT (channel = 'EMERGENCIAL' AND order_no = 0)
GROUP BY channel, order_no HAVING count(DISTINCT raw_values) >= 2
"""


def unified_schema() -> T.StructType:
    """Types of the 23 unified columns, for reading exports back."""
    longs = {"order_no", "crew_id", "city_id", "outcome_id", "type_id", "subtype_id",
             "crew_orders_month", "crew_orders_day", "city_failed_month", "city_failed_day",
             "response_min", "channel_id"}
    fields = []
    for c in UNIFIED_COLUMNS:
        if c in longs:
            t = T.LongType()
        elif c in TIMES:
            t = T.TimestampNTZType()
        else:
            t = T.StringType()
        fields.append(T.StructField(c, t))
    return T.StructType(fields)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unified table exported as ';' CSV with a byte-order mark and read back.

    The header carries the export names; null and empty text are empty
    fields, so empty text reads back as null; times keep their microseconds
    when they have any.
    """
    run = WorkOrderRun(spark, data_dir)
    path = f"{run.out_dir}/unified_orders_csv"
    write_csv(run.unified, path, header=UNIFIED_EXPORT_NAMES)
    return read_csv(spark, path, unified_schema())


_STRINGS = {"crew", "city", "order_type", "order_subtype", "outcome", "channel"}
CSV_ROUND_TRIP_SQL = f"""{WITH_UNIFIED}
SELECT {', '.join(f"NULLIF({c}, '') AS {c}" if c in _STRINGS else c for c in UNIFIED_COLUMNS)}
FROM unified
"""
