"""Dashboard and large-scale reporting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.functions import month_bucket
from fieldflow.operators.approx import approx_distinct_orders, approx_quantiles
from fieldflow.operators.features import response_cap
from fieldflow.operators.kpis import kpi_groups, monthly_crew_ranking, regional_clusters as clusters
from fieldflow.plans.context import WorkOrderRun
from fieldflow.plans.features import WITH_FEATURES
from fieldflow.schemas import OUTCOME_FAILED


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard KPIs per channel, city, crew and request month."""
    return kpi_groups(WorkOrderRun(spark, data_dir).features)


_KPI_SQL = """
SELECT channel, city, crew, CAST(date_trunc('month', requested_at) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT order_no) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE outcome_id = 0) AS BIGINT) AS failed,
       count(*) FILTER (WHERE outcome_id = 0) / count(*) AS failure_rate,
       avg(response_min) AS mean_response_min, avg(travel_min) AS mean_travel_min,
       avg(service_min) AS mean_service_min
FROM features GROUP BY ALL
"""
KPI_SUMMARY_SQL = f"{WITH_FEATURES} {_KPI_SQL}"


def kpi_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top crews of each month by visits (dense rank up to 10), with failure rate."""
    return monthly_crew_ranking(kpi_groups(WorkOrderRun(spark, data_dir).features))


KPI_RANKING_SQL = f"""
{WITH_FEATURES}, kpis AS ({_KPI_SQL}),
totals AS (
  SELECT month, crew, sum(visits) AS visits, sum(failed) AS failed FROM kpis
  WHERE month IS NOT NULL AND crew IS NOT NULL GROUP BY month, crew
),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY month ORDER BY visits DESC) AS r FROM totals
)
SELECT month, crew, CAST(visits AS BIGINT) AS visits, CAST(failed AS BIGINT) AS failed,
       failed / visits AS failure_rate, CAST(r AS INTEGER) AS visit_rank
FROM ranked WHERE r <= 10
"""


def regional_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities clustered into regions by volume, failure rate and mean times (k-means, k=6)."""
    return clusters(WorkOrderRun(spark, data_dir).features)


def approx_distinct_crew_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct orders per crew, day and month, per feed (sketch-based)."""
    return approx_distinct_orders(WorkOrderRun(spark, data_dir).repaired, "crew", "orders_approx")


def approx_city_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct failed orders per city, day and month, per feed (sketch-based)."""
    repaired = WorkOrderRun(spark, data_dir).repaired
    failed = repaired.where(F.col("outcome") == F.lit(OUTCOME_FAILED))
    return approx_distinct_orders(failed, "city", "failed_approx")


def approx_response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of response minutes per channel and month."""
    unified = WorkOrderRun(spark, data_dir).unified
    rows = (unified.where(F.col("requested_at").isNotNull())
            .withColumn("month", month_bucket(F.col("requested_at"))))
    return approx_quantiles(rows, ["channel", "month"], "response_min", [0.25, 0.5, 0.75, 0.95],
                            ["p25", "p50", "p75", "p95"])


def approx_crew_median_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median service minutes per crew from mergeable quantile sketches."""
    features = WorkOrderRun(spark, data_dir).features
    rows = features.where(F.col("crew").isNotNull() & F.col("service_min").isNotNull())
    return approx_quantiles(rows, ["crew"], "service_min", [0.5], ["median_approx"])


def response_sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, city and request month: visits over the channel's response cap.

    The caps are the response-time limits the models train within (five days
    commercial, one day emergency); this report shows where and when they are
    exceeded, before any filtering.  A null request time forms its own month.
    """
    unified = WorkOrderRun(spark, data_dir).unified
    cap = response_cap()
    return (unified.withColumn("month", month_bucket(F.col("requested_at")))
            .groupBy("channel", "city", "month")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_if(F.col("response_min") > cap).alias("breaches"),
                 F.max("response_min").alias("max_response_min"))
            .withColumn("breach_share", F.col("breaches") / F.col("visits")))


RESPONSE_SLA_BREACHES_SQL = f"""
{WITH_FEATURES}
SELECT channel, city, CAST(date_trunc('month', requested_at) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS visits,
       CAST(count(*) FILTER (WHERE response_min > CASE channel_id WHEN 1001 THEN 7200 WHEN 1002 THEN 1440 END) AS BIGINT) AS breaches,
       max(response_min) AS max_response_min,
       count(*) FILTER (WHERE response_min > CASE channel_id WHEN 1001 THEN 7200 WHEN 1002 THEN 1440 END) / count(*) AS breach_share
FROM unified GROUP BY ALL
"""
