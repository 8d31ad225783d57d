"""Jobs over whole tables: functions of (spark, data_dir) that apply the operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.llm.byte_pairs import encode_texts
from fieldflow.llm.near_duplicates import near_duplicates
from fieldflow.llm.nearest_vectors import nearest_vectors
from fieldflow.llm.packing import pack, token_pieces
from fieldflow.llm.page_text import fit_labeller, main_texts
from fieldflow.llm.pair_trees import encode_and_decode
from fieldflow.llm.quality import fit_quality, quality
from fieldflow.llm.samples import held_out
from fieldflow.llm.shared_passages import remove_repeats
from fieldflow.llm.toxicity import fit_toxicity, toxicity
from fieldflow.llm.whitening import whiten
from fieldflow.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vec_id, among all others."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of at most 2048 tokens."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"),
                          tokenizer_file("word_bpe_49k.json"))
    sized = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(sized, ["doc_id", "piece", "ids_crc32"])


def _scored(docs: DataFrame, least: float) -> DataFrame:
    return docs.select("doc_id", held_out().alias("held_out"), "score",
                       (F.col("score") >= least).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return _scored(docs.select("doc_id", toxicity(model)["score"].alias("score")), 0.5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return _scored(docs.select("doc_id", quality(model).alias("score")), 0.3)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(read_table(spark, data_dir, "documents"), path)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    texts = main_texts(pages, fit_labeller(pages), ["page_id", "url"])
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that earlier ones hold."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def reencoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids in the 50k byte-level vocabulary and of the text they give back."""
    coded = encode_and_decode(read_table(spark, data_dir, "documents"),
                              tokenizer_file("byte_bpe_50k.json"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every vector."""
    return whiten(read_table(spark, data_dir, "embeddings"))
