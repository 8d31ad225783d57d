"""Feature filters and flags on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from fieldflow.operators.features import (
    add_calendar,
    exact_median,
    horizon_limit,
    shifted_month,
    within_caps,
)
from fieldflow.plans.features import add_category_code, dummy_levels, sigma_trim, standardize_features


def test_response_caps(spark):
    rows = [(1002, 1440, 10.0), (1002, 1441, 10.0), (1002, -5, 10.0), (1001, 7200, 10.0),
            (1001, 7201, 10.0), (1003, 1, 10.0), (1001, 5, 121.0), (1001, 5, None)]
    df = spark.createDataFrame(rows, "channel_id bigint, response_min bigint, travel_min double")
    kept = sorted((r.channel_id, r.response_min) for r in within_caps(df).collect())
    assert kept == [(1001, 7200), (1002, -5), (1002, 1440)]


def test_horizon(spark):
    as_of = dt.date(2023, 12, 15)
    assert horizon_limit(as_of) == 216
    df = spark.createDataFrame(
        [(dt.datetime(2023, 12, 31, 10),), (dt.datetime(2024, 1, 1),), (None,)],
        "requested_at timestamp_ntz").withColumns({
            "travel_end": F.col("requested_at"), "travel_start": F.col("requested_at")})
    out = [r.in_horizon for r in add_calendar(df, as_of).collect()]
    assert out == [True, False, False]


def test_sigma_trim(spark):
    df = spark.createDataFrame([(10.0,)] * 9 + [(100.0,), (None,)], "travel_min double")
    assert sorted(r.travel_min for r in sigma_trim(df).collect()) == [10.0] * 9
    flat = spark.createDataFrame([(5.0,)] * 4, "travel_min double")
    assert sigma_trim(flat).count() == 0


def test_standardize(spark):
    df = spark.createDataFrame([(1, "train"), (2, "train"), (None, "train"), (9, "test")],
                               "x bigint, split string")
    out = {r.x: r.z_x for r in standardize_features(df, ["x"]).collect()}
    # m = 1.5; values 1, 2, 1.5 -> population deviation sqrt(1/6)
    s = (1 / 6) ** 0.5
    assert abs(out[1] + 0.5 / s) < 1e-9 and abs(out[None]) < 1e-12
    assert abs(out[9] - 7.5 / s) < 1e-9
    const = spark.createDataFrame([(3, "train"), (3, "train")], "x bigint, split string")
    assert {r.z_x for r in standardize_features(const, ["x"]).collect()} == {0.0}


def test_codes_and_dummies(spark):
    df = spark.createDataFrame([("B",), ("A",), (None,), ("a",), ("B",)], "city string")
    codes = {r.city: r.city_code for r in add_category_code(df, "city", "city_code").collect()}
    assert codes == {"A": 0, "B": 1, "a": 2, None: -1}
    rows = spark.createDataFrame([("T1", "B", "c2"), ("T0", "A", "c1"), ("T2", None, "c1")],
                                 "order_type string, city string, crew string")
    levels = [(r.feature, r.level, r.position) for r in dummy_levels(rows).orderBy("position").collect()]
    assert levels == [("order_type", "T1", 0), ("order_type", "T2", 1), ("city", "B", 2),
                      ("crew", "c2", 3)]


def test_shifted_month(spark):
    df = spark.createDataFrame([(11,), (12,), (1,)], "m int")
    plain = [r[0] for r in df.select(shifted_month(F.col("m"), 3)).collect()]
    wrapped = [r[0] for r in df.select(shifted_month(F.col("m"), 3, wrap=True)).collect()]
    assert plain == [14, 15, 4] and wrapped == [2, 3, 4]


def test_exact_median_with_one_dominant_group(spark):
    rows = spark.range(20_001).selectExpr(
        "CASE WHEN id % 10 = 0 THEN id % 7 ELSE -1 END AS crew", "CAST(id * 7919 % 1000 AS DOUBLE) / 8 AS value")
    rows = rows.union(spark.createDataFrame([(99, 1.0), (99, 4.0), (98, None)], "crew long, value double"))
    known = {r.crew: (r.n, r.m) for r in rows.where("value IS NOT NULL").groupBy("crew").agg(
        F.count("value").alias("n"), F.median("value").alias("m")).collect()}
    assert {r.crew: (r["rows"], r.m) for r in exact_median(rows, ["crew"], "value", "m").collect()} == known
