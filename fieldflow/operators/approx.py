"""Bounded-memory estimates for very large inputs: sketches instead of exact sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldflow.functions import day_bucket, month_bucket

# Relative standard deviation of the distinct-count sketch: 4,096 registers per group,
# about 3 KB, within 5% for 95% of groups.
DISTINCT_RSD = 0.02
# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_orders(lines: DataFrame, key: str, value_name: str,
                           rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct order numbers per (channel, key, grain, period).

    HyperLogLog sketches merge map-side, so a hot crew or city costs a fixed
    sketch per task.  Estimates are kept between 1 and the group's line count.
    """
    periods = F.inline(F.array(
        F.struct(F.lit("day").alias("grain"), day_bucket(F.col("travel_start")).alias("period")),
        F.struct(F.lit("month").alias("grain"), month_bucket(F.col("travel_start")).alias("period")),
    ))
    grouped = (lines.where(F.col(key).isNotNull() & F.col("travel_start").isNotNull())
               .select("channel", key, "order_no", periods)
               .groupBy("channel", key, "grain", "period")
               .agg(F.approx_count_distinct("order_no", rsd).alias("_est"),
                    F.count(F.lit(1)).alias("_lines")))
    return grouped.select("channel", key, "grain", "period",
                          F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("_lines"))
                          .cast("bigint").alias(value_name))


def approx_quantiles(df: DataFrame, keys: list, value: str, quantiles: list[float],
                     names: list[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of ``value`` per group, from mergeable quantile sketches."""
    est = F.percentile_approx(value, quantiles, accuracy)
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), est.alias("_q"))
    return grouped.select(*grouped.columns[:len(keys)], "n",
                          *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
