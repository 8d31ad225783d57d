"""Train/test assignment and exact class balancing."""

from collections import Counter

from pyspark.sql import functions as F

from fieldflow.operators.sampling import assign_split, balance_classes


def _rows(spark, spec):
    data = []
    i = 0
    for group, label, n in spec:
        for _ in range(n):
            data.append((group, label, i, float(i % 7)))
            i += 1
    return spark.createDataFrame(data, "g bigint, y bigint, k bigint, v double")


def test_balance_exact_counts(spark):
    df = _rows(spark, [(1, 0, 5), (1, 1, 2), (1, 2, 3), (2, 1, 3), (2, 5, 1)])
    out = balance_classes(df, "g", "y")
    counts = Counter((r.g, r.y) for r in out.collect())
    assert counts == {(1, 0): 2, (1, 1): 2, (2, 1): 3, (2, 5): 1}


def test_balance_rows_unchanged_and_repeatable(spark):
    df = _rows(spark, [(1, 0, 300), (1, 1, 120)])
    a = sorted(tuple(r) for r in balance_classes(df, "g", "y").collect())
    b = sorted(tuple(r) for r in balance_classes(df.repartition(7), "g", "y").collect())
    assert a == b
    src = Counter(tuple(r) for r in df.collect())
    assert all(src[row] >= n for row, n in Counter(a).items())
    assert Counter(r[1] for r in a) == {0: 120, 1: 120}


def test_balance_with_identical_copies(spark):
    # Many identical rows in the larger class: still exactly n rows.
    data = [(1, 0, 1, 1.0)] * 50 + [(1, 0, 2, 2.0)] * 3 + [(1, 1, 3, 3.0)] * 7
    df = spark.createDataFrame(data, "g bigint, y bigint, k bigint, v double")
    out = balance_classes(df, "g", "y").collect()
    assert Counter(r.y for r in out) == {0: 7, 1: 7}


def test_balance_small_buckets(spark):
    # Few hash buckets force the boundary-bucket path.
    df = _rows(spark, [(1, 0, 200), (1, 1, 77)])
    out = balance_classes(df, "g", "y", bucket_bits=2).collect()
    assert Counter(r.y for r in out) == {0: 77, 1: 77}


def test_balance_reads_rows_where_they_are(spark):
    # Besides small tables already counted, the result reads the rows twice: for groups that
    # lack a class and for those cut to size.
    df = _rows(spark, [(1, 0, 30), (1, 1, 12), (2, 0, 4)])
    leaves = balance_classes(df, "g", "y")._jdf.queryExecution().optimizedPlan().collectLeaves()
    names = [leaves.apply(i).nodeName() for i in range(leaves.size())]
    assert sum(name != "InMemoryRelation" for name in names) == 2


def test_split_share_and_partitioning(spark):
    df = spark.range(20000).select(F.col("id").alias("k"), (F.col("id") % 13).alias("v"))
    a = assign_split(df, ["k", "v"])
    share = a.where(F.col("split") == "test").count() / 20000
    assert 0.19 <= share <= 0.21
    b = assign_split(df.repartition(5), ["k", "v"])
    assert (sorted((r.k, r.split) for r in a.collect())
            == sorted((r.k, r.split) for r in b.collect()))
