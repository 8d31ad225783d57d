"""Laws of the jobs whose outputs are open: sketches, clusters, balancing, splitting."""

import math

from pyspark.sql import functions as F

from fieldflow.plans import enrich, features, reports
from tests.helpers import data_dir


def test_approx_distinct_within_bounds(spark):
    folder = data_dir("sf0.001")
    exact = {(r.channel, r.crew, r.grain, r.period): r.orders
             for r in enrich.crew_workload(spark, folder).collect()}
    approx = {(r.channel, r.crew, r.grain, r.period): r.orders_approx
              for r in reports.approx_distinct_crew_orders(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    close = sum(1 for k, v in exact.items() if abs(approx[k] - v) <= 0.05 * v)
    assert close >= 0.95 * len(exact)
    assert all(v >= 1 for v in approx.values())


def test_approx_city_failures_keys(spark):
    folder = data_dir("sf0.001")
    exact = {(r.channel, r.city, r.grain, r.period)
             for r in enrich.city_failures(spark, folder).collect()}
    approx = {(r.channel, r.city, r.grain, r.period)
              for r in reports.approx_city_failures(spark, folder).collect()}
    assert approx == exact


def test_approx_quantile_rank_error(spark):
    folder = data_dir("sf0.001")
    unified = enrich.unified_orders(spark, folder).where(F.col("requested_at").isNotNull())
    values = {}
    for r in unified.select("channel", F.trunc(F.to_date("requested_at"), "month").alias("m"),
                            "response_min").collect():
        values.setdefault((r.channel, r.m), []).append(r.response_min)
    for r in reports.approx_response_quantiles(spark, folder).collect():
        vals = values[(r.channel, r.month)]
        n = len(vals)
        assert r.n == n and r.p25 <= r.p50 <= r.p75 <= r.p95
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            below = sum(1 for x in vals if x < v)
            at_most = sum(1 for x in vals if x <= v)
            assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n


def test_few_cities_are_clustered_in_one_task(spark):
    assert reports.regional_clusters(spark, data_dir("sf0.001")).rdd.getNumPartitions() == 1


def test_regional_clusters_are_a_local_optimum(spark):
    folder = data_dir("sf0.001")
    rows = reports.regional_clusters(spark, folder).collect()
    measures = ["visits", "failure_rate", "mean_response_min", "mean_travel_min",
                "mean_service_min"]
    cols = []
    for m in measures:
        vals = [float(getattr(r, m)) if getattr(r, m) is not None else None for r in rows]
        known = [v for v in vals if v is not None]
        mean = sum(known) / len(known)
        sd = math.sqrt(sum((v - mean) ** 2 for v in known) / len(known))
        cols.append([0.0 if v is None or sd == 0 else (v - mean) / sd for v in vals])
    points = list(zip(*cols))
    k = max(r.cluster for r in rows) + 1
    assert k <= 6
    cents = {}
    for p, r in zip(points, rows):
        cents.setdefault(r.cluster, []).append(p)
    cents = {c: [sum(x) / len(ps) for x in zip(*ps)] for c, ps in cents.items()}

    def d2(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    for p, r in zip(points, rows):
        own = d2(p, cents[r.cluster])
        assert all(own <= d2(p, c) + 1e-9 for c in cents.values())


def test_balance_law_and_split_share(spark):
    folder = data_dir("sf0.01")
    bal = features.balance_classes(spark, folder)
    counts = {}
    for r in bal.groupBy("channel_id", "outcome_id").count().collect():
        counts[(r.channel_id, r.outcome_id)] = r["count"]
    for ch in {c for c, _ in counts}:
        if (ch, 0) in counts and (ch, 1) in counts:
            assert counts[(ch, 0)] == counts[(ch, 1)]
    split = features.train_test_split(spark, folder)
    n = split.count()
    share = split.where(F.col("split") == "test").count() / n
    assert n >= 10000 and 0.19 <= share <= 0.21
