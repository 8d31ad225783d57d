"""Digests that tell the lines of a feed apart."""

from fieldflow.plans.feeds import values_digest


def test_digest_differs_for_different_values(spark):
    rows = [("a", "b"), ("ab", ""), ("", "ab"), ("a", None), (None, "a"), (None, None), ("-", None),
            ("1:a", None), ("a1:b", ""), ("A", "b"), ("a ", "b")]
    df = spark.createDataFrame(rows + rows, "x string, y string")
    digests = df.select("x", "y", values_digest(["x", "y"]).alias("digest")).distinct().collect()
    assert len(digests) == len({bytes(r.digest) for r in digests}) == len(rows)
