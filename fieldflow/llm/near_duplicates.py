"""Near-duplicate documents: SimHash fingerprints linked under a pigeonring filter."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldflow.llm.components import connected_components
from fieldflow.llm.chunks import settled

# Members of a bucket that are compared pairwise; larger buckets are searched by spreading.
SMALL_BUCKET = 24


def fingerprint_of(text: str, words: int = 4) -> int:
    """SimHash of a text's shingles, as an unsigned 64-bit number.

    A-Z count as lower case and ASCII white space parts words; shingles join
    ``words`` of them by a space, repeats included, and a shorter text is one
    shingle.  A bit is 1 if it is set in over half the shingles' XXH64 hashes
    (seed 42).  A text without words gives 0.
    """
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    stops = np.cumsum([len(word) + 1 for word in found]) - 1
    starts = np.concatenate([[0], stops[:-1] + 1]).tolist()
    stops, digest = stops.tolist()[words - 1:] or [len(joined)], xxhash.xxh64_intdigest
    votes, total = np.zeros(64, "int64"), len(stops)
    for at in range(0, total, 100_000):
        hashes = [digest(joined[a:b], 42) for a, b in
                  zip(starts[at:at + 100_000], stops[at:at + 100_000])]
        bits = np.unpackbits(np.array(hashes, ">u8").view("uint8").reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype="int64")
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big")


def fingerprint(text: str | Column = "text", words: int = 4) -> Column:
    """``fingerprint_of`` a text column, as a signed bigint of the same bits; null counts as empty."""
    @F.arrow_udf("bigint")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [fingerprint_of(value or "", words) for value in texts.to_pylist()]
            yield pa.array(np.array(found, "uint64").view("int64"))

    return sign(F.col(text) if isinstance(text, str) else text)


def segments(number: int) -> np.ndarray:
    """Masks that cut 64 bits into consecutive segments of nearly equal length."""
    edges = [64 * i // number for i in range(number + 1)]
    return np.array([(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])], "uint64")


def within(difference: np.ndarray, radius: int, masks: np.ndarray) -> np.ndarray:
    """Which differences have at most ``radius`` bits, by the pigeonring filter and a full count.

    If ``radius`` bits lie on a ring of m segments, from some segment on every
    chain of l segments holds at most l * radius / m of them.  Pairs without
    such a start are dropped before all their bits are counted.
    """
    counts = np.stack([np.bitwise_count(difference & mask) for mask in masks]).astype("int16")
    m, chain, held = len(masks), np.zeros_like(counts), np.ones(counts.shape, bool)
    for length in range(1, m):
        chain += np.roll(counts, 1 - length, axis=0)
        held &= chain * m <= length * radius
    close = held.any(axis=0)
    close[close] = np.bitwise_count(difference[close]) <= radius
    return close


def _spread(members: np.ndarray, radius: int, masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold a large bucket's groups together, without listing all its pairs.

    Each group spreads from one member to all in reach of those already found,
    so members once reached are not compared with each other again.
    """
    low, high, left = [], [], members
    while len(left):
        found, left = left[:1], left[1:]
        while len(found) and len(left):
            block = max(1, 2 ** 18 // len(left))
            now, found = found[:block], found[block:]
            close = within((now[:, None] ^ left[None, :]).ravel(), radius, masks)
            close = close.reshape(len(now), len(left))
            reached = close.any(axis=0)
            low.append(now[close.argmax(axis=0)[reached]])
            high.append(left[reached])
            found, left = np.concatenate([found, left[reached]]), left[~reached]
    none = [np.zeros(0, "uint64")]
    return np.concatenate(low or none), np.concatenate(high or none)


def _bucket_links(keys: np.ndarray, members: np.ndarray, radius: int,
                  masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links inside the buckets of sorted ``keys``."""
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    size = np.repeat(np.diff(edges), np.diff(edges))
    low, high = [], []
    small = (size > 1) & (size <= SMALL_BUCKET)
    key, member = keys[small], members[small]
    for step in range(1, SMALL_BUCKET):
        at = np.flatnonzero(key[step:] == key[:-step]) if step < len(key) else []
        if not len(at):
            break
        at = at[within(member[at] ^ member[at + step], radius, masks)]
        low.append(member[at])
        high.append(member[at + step])
    for start in edges[:-1][np.diff(edges) > SMALL_BUCKET]:
        a, b = _spread(members[start:start + size[start]], radius, masks)
        low.append(a)
        high.append(b)
    none = [np.zeros(0, "uint64")]
    return np.concatenate(low or none), np.concatenate(high or none)


def fingerprint_links(prints: DataFrame, radius: int = 4, number: int | None = None) -> DataFrame:
    """Links (low, high) that join all distinct fingerprints within ``radius`` bits of each other.

    Two such fingerprints agree in all but ``radius`` of ``number`` segments, so
    one of the tables that key on the other segments brings them together.
    ``number`` grows with the logarithm of the table, which keeps buckets small.
    Every pair in reach is joined by the links, directly or over others.
    """
    prints = settled(prints.select("fingerprint").distinct())
    if number is None:
        bits = max(prints.count(), 2).bit_length() + 2
        number = next((m for m in range(radius + 2, 13) if 64 * (m - radius) >= bits * m), 13)
    masks = segments(number)
    tables = np.array([np.bitwise_or.reduce(masks[list(chosen)])
                       for chosen in combinations(range(number), number - radius)], "uint64")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy(zero_copy_only=False)
            for i, table in enumerate(tables):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), i, "int32")),
                     pa.array((found.view("uint64") & table).view("int64")), pa.array(found)],
                    ["table", "key", "fingerprint"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["table", "key", "fingerprint"]
        held = [np.zeros(0, "int32"), np.zeros(0, "int64"), np.zeros(0, "uint64")]

        def links(table: np.ndarray, key: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
            bucket = np.cumsum(np.concatenate([[0], (key[1:] != key[:-1])
                                               | (table[1:] != table[:-1])]))
            pairs = _bucket_links(bucket[:len(found)], found, radius, masks)
            return pa.RecordBatch.from_arrays([pa.array(x.view("int64")) for x in pairs],
                                              ["low", "high"])

        for batch in batches:
            new = [batch.column(name).to_numpy(zero_copy_only=False) for name in names]
            held = [np.concatenate([a, b.view(a.dtype)]) for a, b in zip(held, new)]
            if not len(held[0]):
                continue
            # the last bucket may go on in the next batch
            last = (held[0] == held[0][-1]) & (held[1] == held[1][-1])
            cut = int(np.argmax(last))
            if cut:
                yield links(*(x[:cut] for x in held))
                held = [x[cut:] for x in held]
        yield links(*held)

    keys = prints.mapInArrow(keyed, "table int, key bigint, fingerprint bigint")
    return (keys.repartition("table", "key").sortWithinPartitions("table", "key")
            .mapInArrow(linked, "low bigint, high bigint"))


def near_duplicates(docs: DataFrame, radius: int = 4, words: int = 4, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the least key that a document reaches over links, its
    own included.  Null texts count as empty, and texts without words are linked
    to each other like any others.  Repeated rows each keep a row; a null key is
    never a component's id unless all its members lack one.  Other columns are
    not read.
    """
    prints = settled(docs.select(F.col(key), fingerprint(text, words).alias("fingerprint")))
    groups = prints.groupBy("fingerprint").agg(F.min(key).alias("least"))
    parts = connected_components(fingerprint_links(prints, radius))
    groups = groups.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    groups = groups.withColumn("component", F.coalesce("component", "fingerprint"))
    ids = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    of_print = groups.join(ids, "component").select("fingerprint", "component_id")
    return (prints.join(of_print, "fingerprint")
            .select(key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))
