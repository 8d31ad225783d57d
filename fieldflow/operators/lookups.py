"""Resolving feed labels to lookup IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldflow.schemas import FeedSpec


def dimension(dims: DataFrame, name: str, key: str, id_name: str) -> DataFrame:
    """One list of ``dims`` as (key, id) with the caller's column names."""
    return (dims.where(F.col("dimension") == name)
            .select(F.col("label").alias(key), F.col("id").alias(id_name)))


def attach_ids(lines: DataFrame, dims: DataFrame, spec: FeedSpec,
               broadcast: bool = True) -> DataFrame:
    """Crew, city, outcome, type and subtype IDs by exact label match.

    All lookups are inner joins (an unmatched line is dropped, a label listed n
    times yields n rows) except the emergency cause, which keeps an unknown
    cause with a null type_id.  Null labels never match.  The lists come from
    the fixed-size lookup sheet, so they are broadcast when it is small.
    """
    hint = F.broadcast if broadcast else (lambda d: d)
    joins = [
        ("crew", "crew", "crew_id", "inner"),
        ("city", "city", "city_id", "inner"),
        ("outcome", "outcome", "outcome_id", "inner"),
        (spec.type_dimension, "order_type", "type_id", spec.type_join),
        (spec.subtype_dimension, "order_subtype", "subtype_id", "inner"),
    ]
    out = lines
    for dim_name, key, id_name, how in joins:
        out = out.join(hint(dimension(dims, dim_name, key, id_name)), key, how)
    return out

