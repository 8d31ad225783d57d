"""Repeatable train/test assignment and exact class balancing."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT_SEED = 42
TEST_SHARE = 0.2
NULL_MARK = "\u001e"  # stands for null inside a row key
FIELD_SEP = "\u001f"  # separates fields inside a row key
MAX_BROADCAST_GROUPS = 100_000


def _text(df: DataFrame, name: str) -> F.Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    elif not isinstance(dtype, T.StringType):
        c = c.cast("string")
    return F.coalesce(c, F.lit(NULL_MARK))


def row_draw(df: DataFrame, columns: list[str], salt: str) -> F.Column:
    """A uniform 32-bit draw from a row's values: the first 8 hex digits of an MD5.

    Only the row's own values and ``salt`` enter the digest, so the draw does
    not depend on partitioning or row order and any engine can reproduce it.
    """
    key = F.concat_ws(FIELD_SEP, F.lit(salt), *[_text(df, c) for c in columns])
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def split_threshold(test_share: float = TEST_SHARE) -> int:
    return int(round(test_share * 2 ** 32))


def assign_split(df: DataFrame, columns: list[str], seed: int = SPLIT_SEED,
                 test_share: float = TEST_SHARE) -> DataFrame:
    """Add ``split`` = 'test' for about ``test_share`` of rows, else 'train'."""
    draw = row_draw(df, columns, f"split:{seed}")
    return df.withColumn("split", F.when(draw < split_threshold(test_share), "test")
                         .otherwise("train"))


def assign_fold(df: DataFrame, columns: list[str], folds: int = 3,
                seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``fold`` in 0..folds-1 from a draw independent of the train/test draw."""
    draw = row_draw(df, columns, f"fold:{seed}")
    return df.withColumn("fold", F.pmod(draw, F.lit(folds)).cast("int"))


def balance_classes(df: DataFrame, group: str, label: str, seed: int = SPLIT_SEED,
                    classes: tuple = (0, 1), bucket_bits: int = 16) -> DataFrame:
    """Undersample ``classes`` of ``label`` to equal size within each ``group``, exactly.

    Rows are ordered by a seeded 64-bit hash of their values and the first n
    of each class are kept, n being the smaller class count of the group;
    other labels go.  A group lacking one class keeps all its rows.

    No step ranks a whole class: counts per hash bucket locate the bucket where
    each class reaches n, and only that bucket is counted by exact hash to find
    where its class is cut.  Rows before the cut are kept as they are read, and
    the line at the cut is re-emitted as many times as needed.  So the rows are
    read three times, and none of them moves: every aggregation is map-side
    combined, and a large class or a big group of identical lines never lands
    in one task.
    """
    cols = df.columns
    h = F.xxhash64(F.lit(f"balance:{seed}"), *[F.col(c) for c in cols])
    keyed = df.withColumns({"_h": h, "_b": F.shiftrightunsigned(h, 64 - bucket_bits)})
    in_class = F.col(label).isin(*classes)
    buckets = (keyed.where(in_class).groupBy(group, label, "_b").agg(F.count(F.lit(1)).alias("_c"))
               .persist(StorageLevel.MEMORY_AND_DISK))
    sizes = (buckets.groupBy(group)
             .agg(*[F.coalesce(F.sum(F.when(F.col(label) == k, F.col("_c"))), F.lit(0)).alias(f"_n{i}")
                    for i, k in enumerate(classes)])
             .withColumn("_n", F.least(*[F.col(f"_n{i}") for i in range(len(classes))])))
    balanced_groups = sizes.where(F.col("_n") > 0).select(group, "_n")
    # The per-group tables hold one row per group (per class); they are
    # broadcast only when the number of groups is proven small.
    small = sizes.limit(MAX_BROADCAST_GROUPS + 1).count() <= MAX_BROADCAST_GROUPS
    hint = F.broadcast if small else (lambda d: d)
    # Groups with a missing class keep every row.
    untouched = keyed.join(hint(balanced_groups.select(group)), group, "left_anti")

    w = Window.partitionBy(group, label).orderBy("_b")
    reached = buckets.join(hint(balanced_groups), group).withColumn("_cum", F.sum("_c").over(w))
    cut = (reached.where((F.col("_cum") - F.col("_c") < F.col("_n")) & (F.col("_cum") >= F.col("_n")))
           .select(group, label, F.col("_b").alias("_cut_b"),
                   (F.col("_n") - (F.col("_cum") - F.col("_c"))).alias("_need")))
    edge = keyed.where(in_class).join(hint(cut), [group, label]).where(F.col("_b") == F.col("_cut_b"))
    per_hash = (edge.groupBy(group, label, "_h", "_cut_b", "_need")
                .agg(F.count(F.lit(1)).alias("_c2"), F.first(F.struct(*cols)).alias("_row")))
    w2 = Window.partitionBy(group, label).orderBy("_h")
    last = (per_hash.withColumn("_cum2", F.sum("_c2").over(w2))
            .where((F.col("_cum2") >= F.col("_need")) & (F.col("_cum2") - F.col("_c2") < F.col("_need")))
            .withColumn("_copies", F.col("_need") - (F.col("_cum2") - F.col("_c2")))
            .persist(StorageLevel.MEMORY_AND_DISK))
    ends = last.select(group, label, "_cut_b", F.col("_h").alias("_cut_h"))
    # Hashes of one bucket share their sign, so their order is that of the bucket's rows.
    before = keyed.where(in_class).join(hint(ends), [group, label]).where(
        (F.col("_b") < F.col("_cut_b")) | ((F.col("_b") == F.col("_cut_b")) & (F.col("_h") < F.col("_cut_h"))))
    at_cut = last.select(F.explode(F.array_repeat("_row", F.col("_copies").cast("int"))).alias("_row")
                         ).select("_row.*")
    return (untouched.select(*cols).unionByName(before.select(*cols)).unionByName(at_cut))
