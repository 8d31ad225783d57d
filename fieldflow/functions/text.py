"""Text repairs and lenient number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# White space removed around feed values: space, tab, line feed, carriage return, form feed.
WHITESPACE = " \t\n\r\f"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(c, F.lit(WHITESPACE))


def fix_crew_prefix(c: Column) -> Column:
    """A crew code typed with a leading 'PIR' becomes 'PRI'; case-sensitive."""
    return F.when(c.startswith("PIR"), F.concat(F.lit("PRI"), F.substring(c, 4, 2 ** 31 - 1))).otherwise(c)


def lenient_long(c: Column) -> Column:
    """Read text as a decimal number truncated toward zero; null when not a number."""
    return c.try_cast("decimal(38,9)").try_cast("bigint")


def commercial_order_number(ref: Column) -> Column:
    """Commercial order number: the order_ref text read as a number when all digits, else null."""
    return F.when(ref.rlike(r"^[0-9]+\z"), ref.try_cast("bigint"))


def occurrence_order_number(ref: Column) -> Column:
    """Emergency order number: the number before the first '-', else 0.

    '7200000012 - 1' gives 7200000012, ' 55-2' gives 55, '12.7-1' gives 12;
    null, empty and non-numeric references give 0.
    """
    head = strip_space(F.substring_index(ref, "-", 1))
    return F.coalesce(lenient_long(head), F.lit(0).cast("bigint"))
