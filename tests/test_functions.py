"""Column expressions on hand-built edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from fieldflow.functions import (
    add_months_keep_time,
    commercial_order_number,
    fix_crew_prefix,
    occurrence_order_number,
    parse_feed_time,
    quarter_ordinal,
    round_half_even_or,
    weekday_monday0,
    whole_minutes_between,
)


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_feed_time(spark):
    got = _one(spark, [" 2024-02-29 10:00:00 ", "2023-02-29 10:00:00", "01/07/2022 02:26",
                       "junk", None, "", "-", "#VALUE!", "00/00/0000 00:00",
                       "2024-01-01 10:00:60", "2024-02-30 10:00:00"], parse_feed_time)
    assert got == [dt.datetime(2024, 2, 29, 10), None, dt.datetime(2022, 7, 1, 2, 26), None,
                   None, None, None, None, None, None, None]


def test_occurrence_order_number(spark):
    got = _one(spark, ["7200000012 - 1", " 55-2", "12.7-1", "X-1", "-5", "NA", "SEM REF", None,
                       "\t77\n", " 123 - 4", "77"], occurrence_order_number)
    assert got == [7200000012, 55, 12, 0, 0, 0, 0, 0, 77, 123, 77]


def test_commercial_order_number(spark):
    got = _one(spark, ["3100009653", " 31", "12a", None, ""], commercial_order_number)
    assert got == [3100009653, None, None, None, None]


def test_fix_crew_prefix(spark):
    got = _one(spark, ["PIR01", "PIRPIR1", "XPIR", "pir01", " PIR1", None, "PRI0001"],
               fix_crew_prefix)
    assert got == ["PRI01", "PRIPIR1", "XPIR", "pir01", " PIR1", None, "PRI0001"]


def test_whole_minutes_truncate_toward_zero(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 10, 1, 59)),
         (dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 9, 58, 30)),
         (dt.datetime(2024, 1, 1, 10), None)], "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(whole_minutes_between(F.col("a"), F.col("b"))).collect()]
    assert got == [1, -1, None]


def test_calendar(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1),), (dt.datetime(2024, 1, 7),),
                                (dt.datetime(2023, 11, 30, 10),)], "t timestamp_ntz")
    rows = df.select(weekday_monday0(F.col("t")).alias("w"),
                     add_months_keep_time(F.col("t"), 3).alias("f"),
                     quarter_ordinal(add_months_keep_time(F.col("t"), 3)).alias("q")).collect()
    assert [r.w for r in rows] == [0, 6, 3]
    assert rows[2].f == dt.datetime(2024, 2, 29, 10)
    assert rows[2].q == 216


def test_round_half_even(spark):
    assert _one(spark, [2.5, 3.5, None, -2.5], round_half_even_or, "double") == [2, 4, -1, -2]


def test_order_number_with_a_final_line_break_is_not_all_digits(spark):
    from fieldflow.functions.text import commercial_order_number
    rows = spark.createDataFrame([("123",), ("123\n",), (None,)], "ref string")
    assert [r[0] for r in rows.select(commercial_order_number(rows.ref)).collect()] == [123, None, None]
