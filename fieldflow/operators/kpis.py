"""Dashboard tables: KPI groups, monthly crew rankings and regional clusters."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldflow.functions import month_bucket

KPI_KEYS = ["channel", "city", "crew", "month"]


def kpi_groups(features: DataFrame) -> DataFrame:
    """Visits, orders, failures, failure rate and mean times per channel, city, crew and month."""
    return (features.withColumn("month", month_bucket(F.col("requested_at")))
            .groupBy(*KPI_KEYS)
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_distinct("order_no").alias("orders"),
                 F.count_if(F.col("outcome_id") == 0).alias("failed"),
                 F.avg("response_min").alias("mean_response_min"),
                 F.avg("travel_min").alias("mean_travel_min"),
                 F.avg("service_min").alias("mean_service_min"))
            .withColumn("failure_rate", F.col("failed") / F.col("visits"))
            .select(*KPI_KEYS, "visits", "orders", "failed", "failure_rate", "mean_response_min",
                    "mean_travel_min", "mean_service_min"))


def monthly_crew_ranking(kpis: DataFrame, top: int = 10) -> DataFrame:
    """Crews of each month ranked by visits (dense rank, ties shared), the top ``top`` ranks.

    The window runs over the (month, crew) totals, one partition per month, a
    table of at most crews x months rows.
    """
    totals = (kpis.where(F.col("month").isNotNull() & F.col("crew").isNotNull())
              .groupBy("month", "crew")
              .agg(F.sum("visits").alias("visits"), F.sum("failed").alias("failed"))
              .withColumn("failure_rate", F.col("failed") / F.col("visits")))
    ranked = totals.withColumn("visit_rank", F.dense_rank().over(
        Window.partitionBy("month").orderBy(F.desc("visits"))).cast("int"))
    return ranked.where(F.col("visit_rank") <= top).select(
        "month", "crew", F.col("visits").cast("bigint"), F.col("failed").cast("bigint"),
        "failure_rate", "visit_rank")


CITY_MEASURES = ["visits", "failure_rate", "mean_response_min", "mean_travel_min",
                 "mean_service_min"]
CITIES_PER_TASK = 100_000


def city_profiles(features: DataFrame) -> DataFrame:
    """Per non-null city: visits, failure rate and mean response, travel and service minutes."""
    return (features.where(F.col("city").isNotNull()).groupBy("city")
            .agg(F.count(F.lit(1)).alias("visits"),
                 (F.count_if(F.col("outcome_id") == 0) / F.count(F.lit(1))).alias("failure_rate"),
                 F.avg("response_min").alias("mean_response_min"),
                 F.avg("travel_min").alias("mean_travel_min"),
                 F.avg("service_min").alias("mean_service_min")))


def regional_clusters(features: DataFrame, k: int = 6, seed: int = 42) -> DataFrame:
    """Cities grouped by k-means on their standardized profiles.

    Each measure is standardized across cities (population deviation; a
    constant measure and a missing mean become 0).  k is capped at the number
    of cities.  The profile table has one row per city, so the clustering
    works on a table the size of the city list.
    """
    profiles = city_profiles(features).persist()
    aggs = []
    for m in CITY_MEASURES:
        aggs += [F.avg(F.col(m).cast("double")).alias(f"{m}__mean"),
                 F.stddev_pop(F.col(m).cast("double")).alias(f"{m}__sd")]
    stats = profiles.agg(F.count(F.lit(1)).alias("__n"), *aggs).first()
    n = stats["__n"]
    if not n:
        profiles.unpersist()
        return profiles.withColumn("cluster", F.lit(None).cast("int"))
    scaled = {}
    for m in CITY_MEASURES:
        mean, sd = stats[f"{m}__mean"], stats[f"{m}__sd"]
        if mean is None or not sd:
            scaled[f"_z_{m}"] = F.lit(0.0)
        else:
            scaled[f"_z_{m}"] = F.coalesce((F.col(m).cast("double") - mean) / sd, F.lit(0.0))
    # K-means passes over the cities again and again, and each pass costs a task per partition.
    few = profiles.coalesce(1 + n // CITIES_PER_TASK)
    vectors = VectorAssembler(inputCols=list(scaled), outputCol="_features").transform(
        few.withColumns(scaled))
    model = KMeans(k=min(k, n), seed=seed, maxIter=200, tol=0.0, featuresCol="_features",
                   predictionCol="cluster").fit(vectors)
    out = model.transform(vectors).select(*profiles.columns, F.col("cluster").cast("int"))
    return out
