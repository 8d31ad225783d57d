"""Connected components of a graph that lives in a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldflow.llm.chunks import settled


def forest(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of every node to the least node it reaches, given some links."""
    nodes, at = np.unique(np.concatenate([low, high]), return_inverse=True)
    a, b = at[:len(low)], at[len(low):]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        while (root != root[root]).any():
            root = root[root]
        if (root == before).all():
            own = root != np.arange(len(nodes))
            return nodes[root[own]], nodes[own]


def _contracted(links: DataFrame) -> DataFrame:
    """Each partition's links cut down to a forest: fewer links than nodes."""
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.zeros(0, "int64"), np.zeros(0, "int64")
        for batch in batches:
            a, b = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            low, high = forest(np.concatenate([low, a]), np.concatenate([high, b]))
        yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high)], ["low", "high"])

    return links.mapInArrow(contract, "low bigint, high bigint")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it reaches, of every linked node.

    ``links`` has the bigint columns ``low`` and ``high``; links to oneself and
    repeated links do no harm.  Stars grow and shrink in turn until every node
    hangs on the least node of its component, in a number of steps that grows
    with the logarithm of the graph.  No step collects a node's neighbours.
    """
    links = settled(_contracted(links.where("low != high").selectExpr(
        "least(low, high) AS low", "greatest(low, high) AS high")))
    mark = None
    while True:
        # large star: a node's greater neighbours move to its least neighbour
        both = links.union(links.select("high", "low")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        links = (both.where("other > node").join(least, "node")
                 .select(F.col("least").alias("low"), F.col("other").alias("high"))
                 .where("low != high").distinct())
        # small star: a node's lesser neighbours move to the least of them
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        joined = links.join(least, "high")
        links = settled(joined.select("least", "high").union(joined.select("least", "low"))
                        .toDF("low", "high").where("low != high").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct())
        mark = now
