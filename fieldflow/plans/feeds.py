"""Feed-level jobs: parsing, name repairs, mean gap and data-quality audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.functions import fix_crew_prefix, occurrence_order_number
from fieldflow.functions.text import strip_space
from fieldflow.functions.times import microseconds_between, month_bucket, parse_dmy, parse_iso
from fieldflow.plans.context import WorkOrderRun
from fieldflow.plans.expected_sql import (
    GAPS,
    LISTED_CITIES,
    PARSED_LINES,
    RAW_LINES,
    TIMES,
    dmy_sql,
    iso_sql,
    strip_sql,
)
from fieldflow.schemas import CITY_SUFFIX, EMERGENCY_FEED, FEEDS, TIME_COLUMNS
from fieldflow.sources.feeds import read_raw_feed
from fieldflow.sources.lookup import listed_city_names
from fieldflow.tables import require_columns, table_path

# Lines later than this many days after their visit count as late.
LATE_AFTER_DAYS = 7


def feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw feeds under one schema: shared names, channel, parsed times and order numbers."""
    return WorkOrderRun(spark, data_dir).lines


FEED_PARSE_SQL = PARSED_LINES


def feed_mean_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, complete (request, travel start) pairs and the mean gap that fills travel starts."""
    return WorkOrderRun(spark, data_dir).gaps


FEED_MEAN_GAP_SQL = f"WITH parsed AS ({PARSED_LINES}) {GAPS}"


def city_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct feed city and its name conformed to the lookup's suffixed labels."""
    run = WorkOrderRun(spark, data_dir)
    listed = listed_city_names(run.sheet)
    counts = run.lines.groupBy("channel", F.col("city").alias("raw_city")).agg(
        F.count(F.lit(1)).alias("lines"))
    side = F.broadcast(listed) if run.broadcast_dims else listed
    joined = counts.join(side, counts["raw_city"] == listed["listed_city"], "left")
    return joined.select(
        "channel", "raw_city",
        F.when(F.col("listed_city").isNotNull(),
               F.concat(F.col("raw_city"), F.lit(CITY_SUFFIX))).otherwise(F.col("raw_city"))
         .alias("city"),
        "lines")


CITY_SUFFIX_SQL = f"""
WITH lines AS ({RAW_LINES}), listed AS ({LISTED_CITIES})
SELECT channel, city AS raw_city,
       CASE WHEN l.listed_city IS NOT NULL THEN city || ' - GO' ELSE city END AS city,
       CAST(count(*) AS BIGINT) AS lines
FROM lines LEFT JOIN listed l ON lines.city = l.listed_city
GROUP BY channel, lines.city, l.listed_city
"""


def crew_prefix_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct feed crew code and its corrected form ('PIR...' typed as 'PRI...')."""
    lines = WorkOrderRun(spark, data_dir).lines
    return (lines.groupBy("channel", F.col("crew").alias("raw_crew"))
            .agg(F.count(F.lit(1)).alias("lines"))
            .select("channel", "raw_crew", fix_crew_prefix(F.col("raw_crew")).alias("crew"),
                    "lines"))


CREW_PREFIX_FIX_SQL = f"""
SELECT channel, crew AS raw_crew,
       CASE WHEN starts_with(crew, 'PIR') THEN 'PRI' || substr(crew, 4) ELSE crew END AS crew,
       CAST(count(*) AS BIGINT) AS lines
FROM ({RAW_LINES}) GROUP BY channel, crew
"""


def occurrence_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct emergency occurrence reference and the order number read from it."""
    raw = read_raw_feed(spark, table_path(data_dir, EMERGENCY_FEED.table), EMERGENCY_FEED)
    return (raw.groupBy("occurrence_ref").agg(F.count(F.lit(1)).alias("lines"))
            .select("occurrence_ref",
                    occurrence_order_number(F.col("occurrence_ref")).alias("order_no"), "lines"))


OCCURRENCE_NUMBER_SQL = f"""
SELECT occurrence_ref,
       coalesce(TRY_CAST(trunc(TRY_CAST({strip_sql("split_part(occurrence_ref, '-', 1)")}
                AS DECIMAL(38,9))) AS BIGINT), 0) AS order_no,
       CAST(count(*) AS BIGINT) AS lines
FROM emergency_orders GROUP BY occurrence_ref
"""


def timestamp_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and time column: null, ISO-parsed, day-first-parsed and unparsable values.

    One aggregation pass per feed computes all twenty counts; the tiny result
    is then turned into one row per time column.
    """
    parts = []
    for spec in FEEDS:
        raw = read_raw_feed(spark, table_path(data_dir, spec.table), spec)
        inverse = {v: k for k, v in spec.renames.items()}
        aggs = [F.count(F.lit(1)).alias("lines")]
        for name in TIME_COLUMNS:
            raw_col = F.col(inverse.get(name, name))
            text = strip_space(raw_col)
            iso, dmy = parse_iso(text).isNotNull(), parse_dmy(text).isNotNull()
            aggs += [F.count_if(raw_col.isNull()).alias(f"{name}__null_raw"),
                     F.count_if(iso).alias(f"{name}__iso"),
                     F.count_if(dmy).alias(f"{name}__dmy"),
                     F.count_if(raw_col.isNotNull() & ~iso & ~dmy).alias(f"{name}__failed")]
        wide = raw.agg(*aggs)
        rows = F.array(*[F.struct(F.lit(n).alias("time_column"),
                                  *[F.col(f"{n}__{k}").alias(k)
                                    for k in ("null_raw", "iso", "dmy", "failed")])
                         for n in TIME_COLUMNS])
        parts.append(wide.select(F.lit(spec.channel).alias("channel"), "lines", F.inline(rows)))
    out = parts[0].unionByName(parts[1])
    return out.select("channel", "time_column", "lines", "null_raw", "iso", "dmy", "failed")


TIMESTAMP_PARSE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT channel, '{c}' AS time_column, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_raw,
       CAST(count(*) FILTER (WHERE ({iso_sql(c)}) IS NOT NULL) AS BIGINT) AS iso,
       CAST(count(*) FILTER (WHERE ({dmy_sql(c)}) IS NOT NULL) AS BIGINT) AS dmy,
       CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND ({iso_sql(c)}) IS NULL
                              AND ({dmy_sql(c)}) IS NULL) AS BIGINT) AS failed
FROM ({RAW_LINES}) GROUP BY channel"""
    for c in TIMES)


VALUE_COLUMNS = ["crew", "order_ref", "city", "order_type", "order_subtype", "outcome",
                 *TIME_COLUMNS]


def values_digest(columns: list[str]) -> Column:
    """SHA-256 of several texts; each goes in behind its length, so no two lists of texts read alike."""
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-"))
             for c in columns]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def feed_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: exact repeats, repeated values, and value sets re-delivered in another extract.

    Raw values are compared exactly, null equal to null, by the SHA-256 of the
    eleven value columns, so that no text moves between tasks.  Copies of one
    line collapse in the map-side partial aggregation, so a hot group of copies
    never reaches one task whole.
    """
    parts = []
    for spec in FEEDS:
        raw = read_raw_feed(spark, table_path(data_dir, spec.table), spec)
        inverse = {v: k for k, v in spec.renames.items()}
        values = [inverse.get(c, c) for c in VALUE_COLUMNS]
        delivered = raw.groupBy(values_digest(values).alias("values"), "source_file", "loaded_at").agg(
            F.count(F.lit(1)).alias("n"))
        groups = delivered.groupBy("values").agg(
            F.sum("n").alias("n"),
            F.count_if(F.col("source_file").isNotNull() & F.col("loaded_at").isNotNull()).alias("exact"),
            (F.min("source_file") < F.max("source_file")).alias("in_other_files"))
        parts.append(groups.agg(
            F.sum("n").alias("lines"),
            F.sum("exact").alias("exact_distinct"),
            F.count(F.lit(1)).alias("value_distinct"),
            F.count_if("in_other_files").alias("redelivered"),
        ).select(F.lit(spec.channel).alias("channel"),
                 F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                 (F.coalesce("lines", F.lit(0)) - F.coalesce("exact_distinct", F.lit(0)))
                 .cast("bigint").alias("exact_repeats"),
                 (F.coalesce("lines", F.lit(0)) - F.col("value_distinct"))
                 .cast("bigint").alias("value_repeats"),
                 F.col("redelivered").cast("bigint").alias("redelivered")))
    return parts[0].unionByName(parts[1])


_VALUES_SQL = ", ".join(["crew", "order_ref", "city", "order_type", "order_subtype", "outcome",
                         *TIMES])
FEED_DUPLICATE_AUDIT_SQL = f"""
WITH lines AS ({RAW_LINES}),
g AS (
  SELECT channel, {_VALUES_SQL}, count(*) AS n,
         count(DISTINCT (source_file, loaded_at)) AS exact, count(DISTINCT source_file) AS files
  FROM lines GROUP BY ALL
)
SELECT channel, CAST(sum(n) AS BIGINT) AS lines, CAST(sum(n) - sum(exact) AS BIGINT) AS exact_repeats,
       CAST(sum(n) - count(*) AS BIGINT) AS value_repeats,
       CAST(count(*) FILTER (WHERE files > 1) AS BIGINT) AS redelivered
FROM g GROUP BY channel
"""


def late_extract_audit(spark: SparkSession, data_dir: str,
                       late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per feed and load month: lines, late lines, largest lag and late share.

    A line's event time is its latest parsed time; its lag is the whole days
    (toward zero) from event time to load time.
    """
    lines = WorkOrderRun(spark, data_dir).lines
    event = F.greatest(*[F.col(c) for c in TIME_COLUMNS])
    lag = (microseconds_between(event, F.col("loaded_at")) / F.lit(86_400_000_000)).cast("bigint")
    counted = (lines.select("channel", month_bucket(F.col("loaded_at")).alias("load_month"),
                            lag.alias("lag_days"))
               .where(F.col("lag_days").isNotNull()))
    return (counted.groupBy("channel", "load_month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("lag_days") > late_after_days).alias("late_lines"),
                 F.max("lag_days").alias("max_lag_days"))
            .withColumn("late_share", F.col("late_lines") / F.col("lines")))


LATE_EXTRACT_AUDIT_SQL = f"""
WITH parsed AS ({PARSED_LINES}),
lagged AS (
  SELECT channel, CAST(date_trunc('month', loaded_at) AS DATE) AS load_month,
         (epoch_us(loaded_at) - epoch_us(greatest({', '.join(TIMES)}))) // 86400000000 AS lag_days
  FROM parsed
)
SELECT channel, load_month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE lag_days > {LATE_AFTER_DAYS}) AS BIGINT) AS late_lines,
       CAST(max(lag_days) AS BIGINT) AS max_lag_days,
       count(*) FILTER (WHERE lag_days > {LATE_AFTER_DAYS}) / count(*) AS late_share
FROM lagged WHERE lag_days IS NOT NULL GROUP BY channel, load_month
"""


def workbook_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed workbook decoded into typed rows; rejected workbooks listed with a reason.

    The decoded rows are restaged as one table per channel and the rejected
    workbooks as a list, each replacing earlier output.
    """
    from fieldflow.sources.workbooks import decode_workbooks, decoded_rows, rejected_workbooks

    run = WorkOrderRun(spark, data_dir)
    files = spark.read.parquet(table_path(data_dir, "feed_workbooks"))
    require_columns(files, ["path", "content"], "feed_workbooks")
    decoded = decode_workbooks(files).persist()
    rejected_workbooks(decoded).write.mode("overwrite").parquet(
        f"{run.out_dir}/rejected_workbooks")
    path = f"{run.out_dir}/restaged_feeds"
    decoded_rows(decoded).write.mode("overwrite").partitionBy("channel").parquet(path)
    decoded.unpersist()
    return spark.read.parquet(path).select(
        "path", "row_no", "channel", "crew", "order_ref", "city", "order_type", "order_subtype",
        "outcome", *TIME_COLUMNS)
