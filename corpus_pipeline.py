"""Makes a training corpus of ``documents``: clean, good, free of repeats, packed into sequences.

Every stage takes (spark, docs, data_dir) and works on all that the stage before
it kept.  ``run`` writes each result as Parquet and reads it again, so a lost
executor costs at most one stage's work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldflow.llm.near_duplicates import near_duplicates
from fieldflow.llm.packing import pack, token_pieces
from fieldflow.llm.quality import fit_quality, quality
from fieldflow.llm.queries import tokenizer_file
from fieldflow.llm.shared_passages import remove_repeats
from fieldflow.llm.toxicity import fit_toxicity, toxicity
from fieldflow.session import checkpoint_root
from fieldflow.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents less likely toxic than not; null and empty texts are clean."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity(model)["score"] < 0.5)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose chance of good quality is at least 0.3; a null text is scored as an empty one."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality(model) >= 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of least doc_id in each near-duplicate group; rows without a doc_id stay.

    Of rows equal in doc_id and text one stays.  Null and empty texts are copies of each other.
    """
    found = near_duplicates(docs.where("doc_id IS NOT NULL"))
    chosen = found.where("doc_id = component_id").select("doc_id").distinct()
    once = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    columns = docs.columns
    kept = docs.join(chosen, "doc_id", "left_semi").select(
        F.struct(*columns).alias("row"), F.row_number().over(once).alias("number"))
    return (kept.where("number = 1").select("row.*")
            .unionByName(docs.where("doc_id IS NULL")))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold; characters cut in part go as well.

    A null text becomes empty.  Rows of equal doc_id are cut each on its own.
    """
    rest = remove_repeats(docs, carry=[c for c in docs.columns if c != "text"])
    kept, cut = F.col("kept").cast("string"), F.col("n_removed") > 0
    text = F.when(F.is_valid_utf8(kept), kept).otherwise(
        F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit("")))

    def column(name: str) -> Column:
        old = F.col(f"carried.`{name}`")
        return text if name == "text" else F.when(cut, F.length(text)).otherwise(old) if name == "n_chars" else old

    return rest.select(*(column(c).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents with their ids and their places in sequences of 2048 tokens.

    A null text is packed like an empty one, as its end mark alone.
    """
    return pack(token_pieces(docs, tokenizer_file("word_bpe_49k.json")), ["doc_id", "piece", "ids"])


STAGES = [("toxicity", drop_toxic), ("quality", keep_good), ("near_duplicates", drop_near_duplicates),
          ("repeated_passages", cut_repeats), ("packing", pack_sequences)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over ``documents``."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
