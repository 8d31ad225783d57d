"""Labelled texts to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str | Column = "doc_id") -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                   max_chars: int = 100_000) -> tuple[list[str], list[int]]:
    """At most ``rows`` texts with their labels, drawn by a hash of ``doc_id``.

    Leaves out held-out documents, labels other than 0 and 1, and texts of over
    ``max_chars`` characters, so that the sample fits the driver whatever the
    input.  The draw does not depend on how the rows are spread.
    """
    drawn = (labels.where(~held_out() & F.col(label).isin(0, 1))
             .select("doc_id", F.col(label).cast("int").alias("_label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(rows))
    found = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
             .where(F.length("text") <= max_chars)
             .select("text", "_label").collect())
    found.sort()
    return [row[0] for row in found], [row[1] for row in found]
