"""The wide lookup sheet, split into (dimension, label, id) lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldflow.schemas import CITY_SUFFIX, USED_LOOKUP_LISTS
from fieldflow.tables import require_columns

# A sheet above this many rows is not broadcast to the joins.
MAX_BROADCAST_SHEET_ROWS = 1_000_000


def lookup_dimensions(sheet: DataFrame, lists: list[str] = USED_LOOKUP_LISTS) -> DataFrame:
    """One row per used list entry whose label is not null.

    Labels are kept exactly as stored and nothing is deduplicated; a blank ID
    reads as 0.  The sheet is scanned once: each row fans out to its lists.
    """
    require_columns(sheet, [c for name in lists for c in (name, f"{name}_id")], "lookup sheet")
    entries = F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(name).alias("label"),
                 F.coalesce(F.col(f"{name}_id").cast("bigint"), F.lit(0).cast("bigint")).alias("id"))
        for name in lists
    ])
    return (sheet.select(F.inline(entries))
            .where(F.col("label").isNotNull())
            .select("dimension", "label", "id"))


def listed_city_names(sheet: DataFrame, suffix: str = CITY_SUFFIX) -> DataFrame:
    """Feed spellings of the city labels that carry ``suffix`` in the sheet."""
    label = F.col("city")
    return (sheet.where(label.endswith(suffix))
            .select(label.substr(F.lit(1), F.length(label) - len(suffix)).alias("listed_city"))
            .distinct())


def sheet_is_small(sheet: DataFrame, max_rows: int = MAX_BROADCAST_SHEET_ROWS) -> bool:
    """Whether the sheet (and so every list cut from it) is small enough to broadcast.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap on any input.
    """
    return sheet.limit(max_rows + 1).count() <= max_rows
