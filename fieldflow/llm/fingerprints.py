"""SimHash fingerprints of texts and the search for similar ones, in SQL functions alone."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64


def text_fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (bigint) of every text.

    The terms are the pairs of adjacent lower-case words (a single word pairs
    with nothing).  Each term's hash votes on every bit with the term's length
    as its weight, so that short common words count little; a bit is 1 where the
    ones outweigh the zeros.  Equal texts have equal fingerprints; a null, empty
    or blank text gives 0.  Repeated rows of one key and text give one row; other
    columns are not read.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    # the text's hash tells rows apart that share a key
    rows = texts.select(*keys, F.xxhash64(text).alias("_text"), words.alias("_words"))
    following = F.expr("slice(_words, 2, greatest(size(_words) - 1, 1))")
    pairs = rows.select(*keys, "_text", F.explode_outer(F.arrays_zip(
        F.col("_words").alias("a"), following.alias("b"))).alias("_pair"))
    last = F.col("_pair.b").isNull()
    terms = pairs.select(*keys, "_text", F.xxhash64("_pair.a", "_pair.b").alias("_hash"),
                         F.when(F.col("_pair.a").isNull(), 0)
                         .otherwise(F.length("_pair.a") + F.when(last, 0).otherwise(
                             F.length("_pair.b"))).cast("long").alias("_weight"))
    # two counters share a bigint: bit i and bit i + 32
    lanes = [F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(0x100000001)) * F.col("_weight"))
             .alias(f"_votes{i}") for i in range(BITS // 2)]
    voted = terms.groupBy(*keys, "_text").agg(F.sum("_weight").alias("_all"), *lanes)
    return voted.select(*keys, reduce(Column.bitwiseOR, (
        F.when(2 * votes > F.col("_all"), F.lit(1 << i if i < 63 else -(1 << 63))).otherwise(0)
        for i, votes in enumerate(
            [F.col(f"_votes{i}").bitwiseAND(F.lit(0xFFFFFFFF)) for i in range(32)]
            + [F.shiftrightunsigned(f"_votes{i}", 32) for i in range(32)]))).alias("fingerprint"))


def distance(a: str | Column, b: str | Column) -> Column:
    """Bits in which two fingerprints differ."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of bits that two fingerprints have in common, 0 to 1."""
    return 1.0 - distance(a, b) / F.lit(float(BITS))


def hex_digits(fingerprint: str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def similar_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3,
                         blocks: int = 6) -> DataFrame:
    """Every distinct (query, fingerprint, distance) within ``radius`` bits.

    Both inputs have a column ``fingerprint``; nulls match nothing.  Two
    fingerprints in reach agree in all but ``radius`` of ``blocks`` blocks of
    bits, so one of the tables, each keyed on another choice of blocks, holds
    both under one key.  More blocks make longer keys and more tables.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << b) - (1 << a) for a, b in chosen)
             for chosen in combinations(list(zip(edges, edges[1:])), blocks - radius)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]

    def keyed(df: DataFrame, name: str) -> DataFrame:
        keys = F.array(*(F.struct(F.lit(i).alias("table"),
                                  F.col(name).bitwiseAND(F.lit(mask)).alias("key"))
                         for i, mask in enumerate(signed)))
        return (df.select(F.col("fingerprint").alias(name)).where(f"{name} IS NOT NULL").distinct()
                .select(name, F.explode(keys).alias("_at")).select(name, "_at.*"))

    return (keyed(queries, "query").join(keyed(prints, "fingerprint"), ["table", "key"])
            .withColumn("distance", distance("query", "fingerprint"))
            .where(F.col("distance") <= radius)
            .select("query", "fingerprint", "distance").distinct())
