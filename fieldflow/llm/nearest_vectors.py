"""Approximate nearest neighbours by cross-polytope hashing with several probes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldflow.llm.chunks import settled

# Vectors hashed by one task; a bucket's vectors travel in blocks of one row each.
BLOCK_ROWS = 16_384
# Up to so many vectors of similar length are compared with every query: a query's nearest
# among few lie at wide angles, where hashes seldom meet.
FEW = 1024
# Pairs of query and neighbour that a task holds before it drops all but the best of each query.
HELD_PAIRS = 2_000_000
PAIR = ["query", "leader", "score"]


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row; the width is a power of two."""
    rows, width, half = len(x), x.shape[1], 1
    while half < width:
        pairs = x.reshape(rows, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]],
                     axis=2).reshape(rows, width)
        half *= 2
    return x / np.sqrt(width)


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` signed axes nearest to each vector after the table's pseudo-rotation."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    signs = np.random.default_rng([17, table]).choice([-1.0, 1.0], (3, width))
    turned = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    for flip in signs:
        turned = _hadamard(turned * flip)
    both = np.concatenate([turned, -turned], axis=1)
    probes = min(probes, 2 * width)
    near = np.argpartition(-both, probes - 1, axis=1)[:, :probes]
    return near if probes == 1 else np.take_along_axis(
        near, np.argsort(-np.take_along_axis(both, near, 1), axis=1, kind="stable"), 1)


def _blocks(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """One row per table, bucket and task: the ids and vectors that fall in the bucket.

    Without tables, all vectors in blocks of at most ``FEW``.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(batch.column(0).to_pylist(),
                                                        batch.column(1).to_pylist())]
        out = []
        for size in {len(vector) for _, vector in rows}:
            own = [row for row in rows if len(row[1]) == size]
            ids = np.array([i for i, _ in own], "int64")
            values = np.array([vector for _, vector in own], "float64")
            for at in range(0, 0 if tables else len(own), FEW):
                out.append({"size": size, "table": 0, "axis": 0, "ids": ids[at:at + FEW].tobytes(),
                            "vectors": values[at:at + FEW].tobytes()})
            unit = values / np.linalg.norm(values, axis=1, keepdims=True)
            for table in range(tables):
                axes = nearest_axes(unit, table, probes)
                for axis in np.unique(axes):
                    at = np.flatnonzero((axes == axis).any(axis=1))
                    out.append({"size": size, "table": table, "axis": int(axis),
                                "ids": ids[at].tobytes(), "vectors": values[at].tobytes()})
            yield pa.RecordBatch.from_pylist(out, pa.schema(
                [("size", pa.int32()), ("table", pa.int32()), ("axis", pa.int32()),
                 ("ids", pa.binary()), ("vectors", pa.binary())]))
            out = []

    tasks = -(-max(1, vectors.count()) // BLOCK_ROWS)
    return vectors.repartition(tasks).mapInArrow(
        hashed, "size int, table int, axis int, ids binary, vectors binary")


def _best(found: list[tuple[np.ndarray, ...]], most: int) -> tuple[np.ndarray, ...]:
    """The ``most`` distinct neighbours of largest score of every query."""
    query, leader, score = map(np.concatenate, zip(*found))
    order = np.lexsort((-score, leader, query))
    query, leader, score = query[order], leader[order], score[order]
    new = np.append(True, (query[1:] != query[:-1]) | (leader[1:] != leader[:-1]))[:len(query)]
    query, leader, score = query[new], leader[new], score[new]
    order = np.lexsort((leader, -score, query))
    near = order[np.arange(len(query)) - np.searchsorted(query, query) < most]
    return query[near], leader[near], score[near]


def usable(vector: str | Column) -> Column:
    """True of vectors that have a direction: not null, not all zero, every component finite."""
    column = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, tables: int = 12,
                    probes: int = 8, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of largest inner product found for every row where ``is_query`` holds.

    Each of ``tables`` hashes files a vector under the signed axis nearest to its
    direction and looks for a query under its ``probes`` nearest ones; all vectors
    met there are compared exactly.  Long vectors can have large products at wide
    angles, so vectors are told apart by length, in steps of a factor of two;
    where a step holds at most ``FEW``, all of them are compared.  Gives query_id, rank (from 1), ``key`` and score, ties
    to the smaller key; a row is not its own neighbour.  Vectors for which
    ``usable`` is false and rows without a key take no part; vectors of another
    length than the query's are not compared.  Equal vectors are searched once;
    of rows repeated with one key, one counts.
    """
    rows = settled(vectors.where(is_query.isNotNull() & F.col(key).isNotNull() & usable(vector))
                   .select(F.col(key).cast("long").alias("id"), is_query.alias("asks"),
                           F.col(vector).cast("array<double>").alias("vector"))
                   .dropDuplicates(["id"]))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest = rows.agg(F.max(norm)).first()[0] or 1.0
    step = F.coalesce(F.floor(F.log2(F.lit(longest)) - F.log2(norm)), F.lit(0))
    # of equal vectors no more than k + 1 can be among a query's k nearest
    copies = Window.partitionBy("vector").orderBy("id")
    index = settled(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
                    .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                    .select(F.element_at("ids", 1).alias("leader"), "ids", "vector"))
    asking = settled(rows.where("asks").join(index, "vector").select("id", "leader"))
    wanted = index.join(asking.select("leader").distinct(), "leader", "left_semi")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, count = [], 0
        for batch in batches:
            for size, a, q, b, v in zip(*batch.columns):
                a, b = (np.frombuffer(x.as_buffer(), "int64") for x in (a, b))
                q, v = (np.frombuffer(x.as_buffer()).reshape(-1, size.as_py()) for x in (q, v))
                score = q @ v.T
                order = np.lexsort((np.broadcast_to(b, score.shape), -score), axis=1)[:, :k + 1]
                found.append((np.repeat(a, order.shape[1]), b[order].ravel(),
                              np.take_along_axis(score, order, 1).ravel()))
                count += order.size
                if count > HELD_PAIRS:
                    found = [_best(found, k + 1)]
                    count = len(found[0][0])
                    if 2 * count > HELD_PAIRS:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, found[0])), PAIR)
                        found, count = [], 0
        if found:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, _best(found, k + 1))), PAIR)

    def meet(held: DataFrame, tables: int) -> DataFrame:
        held = _blocks(held.select("leader", "vector"), tables, 1)
        asked = _blocks(wanted.select("leader", "vector"), tables, probes)
        return (asked.withColumnsRenamed({"ids": "asked", "vectors": "queries"})
                .join(held if tables else F.broadcast(held), ["size", "table", "axis"])
                .select("size", "asked", "queries", "ids", "vectors")
                .mapInArrow(compare, "query long, leader long, score double"))

    sized = index.select("leader", "vector", F.size("vector").alias("size"), step.alias("step"))
    steps = sized.groupBy("size", "step").agg((F.count("*") <= FEW).alias("few"))
    sized = sized.join(F.broadcast(steps), ["size", "step"])
    met = meet(sized.where("few"), 0)
    many = sized.where("NOT few")
    if not many.isEmpty():
        met = met.unionByName(meet(many, tables))
    met = met.groupBy("query", "leader").agg(F.max("score").alias("score"))
    first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = (met.join(index.select("leader", "ids"), "leader")
             .select("query", "score", F.explode("ids").alias("id"))
             .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k + 1))
    last = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (asking.select(F.col("id").alias("query_id"), F.col("leader").alias("query"))
            .join(found.drop("rank"), "query").where("id != query_id")
            .withColumn("rank", F.row_number().over(last)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
