"""Feature jobs: training rows, caps, horizon, trims, codes, splits and balancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldflow.operators.features import exact_median, horizon_limit, response_cap
from fieldflow.operators.sampling import (
    SPLIT_SEED,
    assign_split,
    balance_classes as balance_rows,
    split_threshold,
)
from fieldflow.plans.context import DEFAULT_AS_OF, WorkOrderRun
from fieldflow.plans.expected_sql import WITH_UNIFIED, features_ctes
from fieldflow.schemas import (
    BASE_FEATURES,
    FEATURE_COLUMNS,
    RESPONSE_CAPS,
    UNIFIED_COLUMNS,
)
from fieldflow.sources.csv_io import read_csv, write_csv

WITH_FEATURES = f"{WITH_UNIFIED},\n{features_ctes(horizon_limit(DEFAULT_AS_OF))}"
TRIM_SIGMAS = 2.0


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified orders within the response and travel caps, with durations and calendar parts."""
    return WorkOrderRun(spark, data_dir).features


TRAINING_FEATURES_SQL = f"{WITH_FEATURES} SELECT * FROM features"


def horizon_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows requested in or before the current quarter (as of the run date)."""
    return WorkOrderRun(spark, data_dir).features.where(F.col("in_horizon"))


HORIZON_ROWS_SQL = f"{WITH_FEATURES} SELECT * FROM features WHERE in_horizon"


def outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, unified rows within and above the response cap, before the cap filter."""
    unified = WorkOrderRun(spark, data_dir).unified
    cap = response_cap()
    return (unified.where(F.col("channel_id").isin(*RESPONSE_CAPS))
            .groupBy("channel_id")
            .agg(F.first(cap).alias("cap"),
                 F.count_if(F.col("response_min") <= cap).alias("within_cap"),
                 F.count_if(F.col("response_min") > cap).alias("above_cap")))


OUTLIER_AUDIT_SQL = f"""
{WITH_UNIFIED}
SELECT channel_id, CAST(CASE channel_id WHEN 1001 THEN 7200 ELSE 1440 END AS BIGINT) AS cap,
       CAST(count(*) FILTER (WHERE response_min <= CASE channel_id WHEN 1001 THEN 7200 ELSE 1440 END) AS BIGINT) AS within_cap,
       CAST(count(*) FILTER (WHERE response_min > CASE channel_id WHEN 1001 THEN 7200 ELSE 1440 END) AS BIGINT) AS above_cap
FROM unified WHERE channel_id IN (1001, 1002) GROUP BY channel_id
"""


def travel_stats(features: DataFrame, sigmas: float = TRIM_SIGMAS) -> DataFrame:
    """Rows, mean and sample deviation of travel minutes, and the trim threshold."""
    return features.agg(
        F.count("travel_min").alias("rows"),
        F.avg("travel_min").alias("mean_travel_min"),
        F.stddev_samp("travel_min").alias("sd_travel_min"),
    ).withColumn("threshold", F.col("mean_travel_min") + sigmas * F.col("sd_travel_min"))


def travel_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of travel minutes over training rows, and the trim threshold."""
    return travel_stats(WorkOrderRun(spark, data_dir).features)


TRAVEL_TIME_STATS_SQL = f"""
{WITH_FEATURES}
SELECT CAST(count(travel_min) AS BIGINT) AS rows, avg(travel_min) AS mean_travel_min,
       stddev_samp(travel_min) AS sd_travel_min,
       avg(travel_min) + 2 * stddev_samp(travel_min) AS threshold
FROM features
"""


def sigma_trim(features: DataFrame, sigmas: float = TRIM_SIGMAS) -> DataFrame:
    """Rows with travel minutes strictly below mean + ``sigmas`` sample deviations.

    The statistics are one aggregate row; its threshold is read as a scalar
    and applied as a literal filter.  A null threshold keeps no row.
    """
    threshold = travel_stats(features, sigmas).first()["threshold"]
    if threshold is None:
        return features.where(F.lit(False))
    return features.where(F.col("travel_min") < F.lit(threshold))


def travel_sigma_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows whose travel minutes lie strictly below mean plus two sample deviations."""
    return sigma_trim(WorkOrderRun(spark, data_dir).features)


TRAVEL_SIGMA_TRIM_SQL = f"""
{WITH_FEATURES}
SELECT * FROM features
WHERE travel_min < (SELECT avg(travel_min) + 2 * stddev_samp(travel_min) FROM features)
"""


def add_category_code(df: DataFrame, column: str, code_name: str) -> DataFrame:
    """Add the zero-based rank of ``column`` among its distinct non-null values; null -1.

    Ranks are taken over the distinct values only (a table of one column's
    labels), then joined back to the rows.
    """
    levels = (df.where(F.col(column).isNotNull()).select(F.col(column).alias("_level")).distinct()
              .withColumn(code_name, (F.row_number().over(Window.orderBy("_level")) - 1).cast("int")))
    joined = df.join(levels, df[column] == levels["_level"], "left")
    return joined.withColumn(code_name, F.coalesce(F.col(code_name), F.lit(-1))).drop("_level")


def city_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training city with its code (rank in sorted order, -1 for null) and row count."""
    features = WorkOrderRun(spark, data_dir).features
    counts = features.groupBy("city").agg(F.count(F.lit(1)).alias("rows"))
    return add_category_code(counts, "city", "city_code").select("city", "city_code", "rows")


CITY_CATEGORY_CODES_SQL = f"""
{WITH_FEATURES}
SELECT city, CAST(CASE WHEN city IS NULL THEN -1 ELSE dense_rank() OVER (ORDER BY city) - 1 END AS INTEGER) AS city_code,
       CAST(n AS BIGINT) AS rows
FROM (SELECT city, count(*) AS n FROM features GROUP BY city)
"""


def crew_median_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median service minutes per crew and per city, and its half-even rounding."""
    features = WorkOrderRun(spark, data_dir).features
    rows = F.array(F.struct(F.lit("crew").alias("grain"), F.col("crew").alias("value")),
                   F.struct(F.lit("city").alias("grain"), F.col("city").alias("value")))
    long = features.select("service_min", F.inline(rows)).where(F.col("value").isNotNull())
    med = exact_median(long, ["grain", "value"], "service_min", "median_service_min")
    return med.withColumn("median_rounded",
                          F.coalesce(F.bround("median_service_min", 0).cast("bigint"),
                                     F.lit(-1).cast("bigint")))


CREW_MEDIAN_SERVICE_SQL = f"""
{WITH_FEATURES},
long AS (
  SELECT 'crew' AS grain, crew AS value, service_min FROM features WHERE crew IS NOT NULL
  UNION ALL SELECT 'city', city, service_min FROM features WHERE city IS NOT NULL
)
SELECT grain, value, CAST(count(*) AS BIGINT) AS rows, median(service_min) AS median_service_min,
       CAST(coalesce(round_even(median(service_min), 0), -1) AS BIGINT) AS median_rounded
FROM long GROUP BY grain, value
"""


def with_split(features: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Training rows with their repeatable train/test assignment."""
    return assign_split(features, UNIFIED_COLUMNS, seed)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row once, with split 'train' or 'test' (about 80/20, seed 42)."""
    return with_split(WorkOrderRun(spark, data_dir).features)


def _split_sql(seed: int = SPLIT_SEED) -> str:
    parts = []
    for c in UNIFIED_COLUMNS:
        if c in ("requested_at", "travel_start", "travel_end", "work_start", "work_end"):
            parts.append(f"coalesce(strftime({c}, '%Y-%m-%d %H:%M:%S.%f'), chr(30))")
        else:
            parts.append(f"coalesce(CAST({c} AS VARCHAR), chr(30))")
    key = f"concat_ws(chr(31), 'split:{seed}', {', '.join(parts)})"
    draw = f"CAST(('0x' || substr(md5({key}), 1, 8)) AS BIGINT)"
    return f"CASE WHEN {draw} < {split_threshold()} THEN 'test' ELSE 'train' END"


WITH_SPLIT = f"{WITH_FEATURES}, split_rows AS (SELECT *, {_split_sql()} AS split FROM features)"
TRAIN_TEST_SPLIT_SQL = f"{WITH_SPLIT} SELECT * FROM split_rows"


def balance_input(horizon: DataFrame) -> DataFrame:
    return horizon.where(F.col("service_min").isNotNull() & F.col("travel_min").isNotNull())


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horizon rows with outcome classes 0 and 1 undersampled to equal size per channel."""
    horizon = WorkOrderRun(spark, data_dir).features.where(F.col("in_horizon"))
    return balance_rows(balance_input(horizon), "channel_id", "outcome_id")


def class_counts(horizon: DataFrame, balanced: DataFrame) -> DataFrame:
    before = (horizon.where(F.col("outcome_id").isNotNull())
              .groupBy("channel_id", "outcome_id").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("stage", F.lit("before")))
    after = (balanced.groupBy("channel_id", "outcome_id").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("stage", F.lit("after")))
    return before.unionByName(after).select("stage", "channel_id", "outcome_id", "rows")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome class counts per channel on horizon rows, before and after balancing."""
    horizon = WorkOrderRun(spark, data_dir).features.where(F.col("in_horizon"))
    balanced = balance_rows(balance_input(horizon), "channel_id", "outcome_id")
    return class_counts(horizon, balanced)


CLASS_DISTRIBUTION_SQL = f"""
{WITH_FEATURES},
horizon AS (SELECT * FROM features WHERE in_horizon),
base AS (SELECT * FROM horizon WHERE service_min IS NOT NULL AND travel_min IS NOT NULL),
sizes AS (
  SELECT channel_id, count(*) FILTER (WHERE outcome_id = 0) AS n0,
         count(*) FILTER (WHERE outcome_id = 1) AS n1
  FROM base GROUP BY channel_id
),
after AS (
  SELECT b.channel_id, b.outcome_id, count(*) AS n FROM base b JOIN sizes s USING (channel_id)
  WHERE s.n0 = 0 OR s.n1 = 0 GROUP BY ALL
  UNION ALL
  SELECT channel_id, k, least(n0, n1) FROM sizes, (VALUES (0), (1)) v(k)
  WHERE n0 > 0 AND n1 > 0
)
SELECT 'before' AS stage, channel_id, outcome_id, CAST(count(*) AS BIGINT) AS rows
FROM horizon WHERE outcome_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'after', channel_id, CAST(outcome_id AS BIGINT), CAST(n AS BIGINT) FROM after
"""


def standardize_features(df: DataFrame, features: list[str] = BASE_FEATURES,
                         train: F.Column | None = None) -> DataFrame:
    """Add ``z_<feature>``: mean-imputed, then centred and scaled by training statistics.

    m is the mean of the non-null training values; s the population deviation
    of the training values with nulls read as m (1 when 0 or undefined).  The
    statistics are one aggregate row read as scalars.
    """
    train = train if train is not None else (F.col("split") == "train")
    aggs = []
    for f in features:
        v = F.col(f).cast("double")
        aggs += [F.avg(v).alias(f"{f}__m"), F.var_pop(v).alias(f"{f}__v"),
                 F.count(v).alias(f"{f}__k")]
    stats = df.where(train).agg(F.count(F.lit(1)).alias("__n"), *aggs).first()
    n = stats["__n"]
    out = {}
    for f in features:
        m, var, k = stats[f"{f}__m"], stats[f"{f}__v"], stats[f"{f}__k"]
        s = (var * k / n) ** 0.5 if (var is not None and n) else None
        s = s if s else 1.0
        v = F.coalesce(F.col(f).cast("double"), F.lit(m).cast("double"))
        out[f"z_{f}"] = (v - F.lit(m).cast("double")) / F.lit(s)
    return df.withColumns(out)


def feature_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with split and the eight base features standardized on train statistics."""
    return standardize_features(with_split(WorkOrderRun(spark, data_dir).features))


def _standardize_sql() -> str:
    stats = ", ".join(
        f"avg(CAST({f} AS DOUBLE)) AS m_{f}, var_pop(CAST({f} AS DOUBLE)) AS v_{f}, "
        f"count({f}) AS k_{f}" for f in BASE_FEATURES)
    zs = ", ".join(
        f"(coalesce(CAST({f} AS DOUBLE), m_{f}) - m_{f}) / "
        f"coalesce(nullif(sqrt(v_{f} * k_{f} / n), 0), 1) AS z_{f}" for f in BASE_FEATURES)
    return f"""
{WITH_SPLIT},
stats AS (SELECT count(*) AS n, {stats} FROM split_rows WHERE split = 'train')
SELECT split_rows.*, {zs} FROM split_rows, stats
"""


FEATURE_STANDARDIZE_SQL = _standardize_sql()

DUMMY_FEATURES = ["order_type", "city", "crew"]


def dummy_levels(train_rows: DataFrame, features: list[str] = DUMMY_FEATURES) -> DataFrame:
    """The dummy columns: per feature its sorted training levels with the first dropped.

    position numbers the columns across features in the given order.
    """
    rows = F.array(*[F.struct(F.lit(i).alias("_fi"), F.lit(f).alias("feature"),
                              F.col(f).alias("level")) for i, f in enumerate(features)])
    levels = (train_rows.select(F.inline(rows)).where(F.col("level").isNotNull())
              .select("_fi", "feature", "level").distinct())
    ranked = levels.withColumn("_r", F.row_number().over(
        Window.partitionBy("_fi").orderBy("level")))
    kept = ranked.where(F.col("_r") > 1)
    return kept.withColumn("position", (F.row_number().over(
        Window.orderBy("_fi", "level")) - 1).cast("int")).select("feature", "level", "position")


def category_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dummy columns encoding service type, city and crew for the ideal-time model."""
    split = with_split(WorkOrderRun(spark, data_dir).features)
    return dummy_levels(split.where(F.col("split") == "train"))


CATEGORY_DUMMIES_SQL = f"""
{WITH_SPLIT},
levels AS (
  SELECT DISTINCT 0 AS fi, 'order_type' AS feature, order_type AS level FROM split_rows WHERE split = 'train' AND order_type IS NOT NULL
  UNION ALL SELECT DISTINCT 1, 'city', city FROM split_rows WHERE split = 'train' AND city IS NOT NULL
  UNION ALL SELECT DISTINCT 2, 'crew', crew FROM split_rows WHERE split = 'train' AND crew IS NOT NULL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY fi ORDER BY level) AS r FROM levels)
SELECT feature, level, CAST(row_number() OVER (ORDER BY fi, level) - 1 AS INTEGER) AS position
FROM ranked WHERE r > 1
"""

EXPORT_TEXT_COLUMNS = ["channel", "order_no", "crew", "requested_at", "service_min", "work_min",
                       "travel_min"]


def fixed_decimal_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features written as ';' CSV with two-decimal durations, read back as text."""
    run = WorkOrderRun(spark, data_dir)
    path = f"{run.out_dir}/training_features_csv"
    write_csv(run.features, path, two_decimals=["service_min", "work_min", "travel_min"])
    schema = T.StructType([T.StructField(c, T.StringType()) for c in FEATURE_COLUMNS])
    return read_csv(spark, path, schema).select(*EXPORT_TEXT_COLUMNS)


FIXED_DECIMAL_EXPORT_SQL = f"""
{WITH_FEATURES}
SELECT channel, CAST(order_no AS VARCHAR) AS order_no, crew,
       CASE WHEN strftime(requested_at, '%f') = '000000' THEN strftime(requested_at, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(requested_at, '%Y-%m-%d %H:%M:%S.%f') END AS requested_at,
       printf('%.2f', service_min) AS service_min, printf('%.2f', work_min) AS work_min,
       printf('%.2f', travel_min) AS travel_min
FROM features
"""
