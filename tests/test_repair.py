"""Timeline repair, counts and lookups on small made-up feed lines."""

import datetime as dt

from fieldflow.operators.lookups import attach_ids
from fieldflow.operators.repair import fill_and_clamp, fix_names, mean_gap
from fieldflow.operators.workload import attach_counts, city_failures, crew_workload
from fieldflow.schemas import COMMERCIAL_FEED, EMERGENCY_FEED, LINE_COLUMNS

T = dt.datetime
LINE_SCHEMA = ("channel string, crew string, order_ref string, order_no bigint, city string, "
               "order_type string, order_subtype string, outcome string, "
               "requested_at timestamp_ntz, travel_start timestamp_ntz, travel_end timestamp_ntz, "
               "work_start timestamp_ntz, work_end timestamp_ntz, source_file string, "
               "loaded_at timestamp_ntz")


def line(channel="COMERCIAL", crew="PRI1", order_no=7, city="A", outcome="EFETIVA",
         req=None, ts=None, te=None, ws=None, we=None, order_type="T", order_subtype="S"):
    return (channel, crew, str(order_no), order_no, city, order_type, order_subtype, outcome,
            req, ts, te, ws, we, "f.xlsx", T(2024, 1, 5))


def test_fill_in_order_then_clamp(spark):
    rows = [
        line(req=T(2024, 1, 1, 8), ts=T(2024, 1, 1, 8, 10)),   # gap 10 min
        line(req=T(2024, 1, 1, 8), ts=T(2024, 1, 1, 8, 30)),   # gap 30 min
        line(req=T(2024, 1, 1, 8)),                             # four null times
        line(req=None, ts=T(2024, 1, 1, 10), te=T(2024, 1, 1, 9)),  # inverted travel
    ]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    gaps = mean_gap(lines)
    assert gaps.collect()[0].gap_us == 20 * 60 * 1_000_000
    out = fill_and_clamp(lines, gaps).collect()
    r = out[2]
    assert (r.travel_start, r.travel_end, r.work_start, r.work_end) == (
        T(2024, 1, 1, 8, 20), T(2024, 1, 1, 9, 20), T(2024, 1, 1, 9, 20), T(2024, 1, 1, 10, 20))
    assert r.response_min == 20
    inv = out[3]
    # Work start inherits the unclamped travel end; clamping comes after filling.
    assert (inv.travel_end, inv.work_start, inv.work_end) == (
        T(2024, 1, 1, 10), T(2024, 1, 1, 9), T(2024, 1, 1, 10))
    assert inv.response_min == 0


def test_no_complete_pair_keeps_travel_start_null(spark):
    lines = spark.createDataFrame([line(req=T(2024, 1, 1, 8))], LINE_SCHEMA)
    gaps = mean_gap(lines)
    assert gaps.collect()[0].gap_us is None
    r = fill_and_clamp(lines, gaps).collect()[0]
    assert r.travel_start is None and r.travel_end is None and r.response_min == 0


def test_names_fixed(spark):
    lines = spark.createDataFrame(
        [line(crew="PIR01", city="CATALAO", outcome=None), line(crew="pir01", city="Catalao"),
         line(crew=None, city="CATALAO - GO"), line(city=None)], LINE_SCHEMA)
    listed = spark.createDataFrame([("CATALAO",)], "listed_city string")
    out = fix_names(lines, listed).collect()
    assert [r.crew for r in out] == ["PRI01", "pir01", None, "PRI1"]
    assert [r.city for r in out] == ["CATALAO - GO", "Catalao", "CATALAO - GO", None]
    assert out[0].outcome == "EFETIVA"
    assert fix_names(lines, listed).columns == LINE_COLUMNS


def test_workload_and_city_counts(spark):
    day = T(2024, 1, 1, 9)
    rows = [line(order_no=7, ts=day, outcome="NÃO EFETIVA"),
            line(order_no=7, ts=day, outcome="NÃO EFETIVA"),
            line(order_no=8, ts=day),
            line(crew=None, order_no=9, ts=day),
            line(city="B", order_no=10, ts=day),
            line(order_no=11, ts=T(2024, 1, 20, 9))]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    work, fails = crew_workload(lines), city_failures(lines)
    counted = attach_counts(lines, work, fails).orderBy("order_no").collect()
    by_no = {}
    for r in counted:
        by_no.setdefault(r.order_no, r)
    assert by_no[7].crew_orders_day == 3  # orders 7, 8 and 10 on PRI1 that day
    assert by_no[7].crew_orders_month == 4  # and order 11 later that month
    assert by_no[9].crew_orders_day is None
    assert by_no[7].city_failed_day == 1 and by_no[8].city_failed_day == 1
    assert by_no[10].city_failed_day == 0 and by_no[10].city_failed_month == 0
    assert by_no[11].city_failed_day == 0 and by_no[11].city_failed_month == 1
    assert len(counted) == len(rows)
    # Law: a day's count never exceeds its month's.
    assert all(r.crew_orders_day <= r.crew_orders_month for r in counted if r.crew is not None)


def test_lookups(spark):
    dims = spark.createDataFrame(
        [("crew", "PRI1", 1), ("crew", "PRI1", 11), ("city", "A", 5), ("outcome", "EFETIVA", 1),
         ("service_type", "T", 3), ("service_subtype", "S", 4), ("cause", "T", 103),
         ("complaint", "S", 204)], "dimension string, label string, id bigint")
    base = [("PRI1", "A", "EFETIVA", "T", "S"), ("PRI1", "A", "EFETIVA", "UNLISTED", "S"),
            (None, "A", "EFETIVA", "T", "S")]
    df = spark.createDataFrame(base, "crew string, city string, outcome string, "
                                     "order_type string, order_subtype string")
    com = attach_ids(df, dims, COMMERCIAL_FEED).collect()
    assert sorted(r.crew_id for r in com) == [1, 11]  # listed twice: two rows; unlisted type goes
    emg = attach_ids(df, dims, EMERGENCY_FEED).collect()
    assert sorted((r.order_type, r.type_id, r.crew_id) for r in emg) == [
        ("T", 103, 1), ("T", 103, 11), ("UNLISTED", None, 1), ("UNLISTED", None, 11)]
    assert all(r.crew is not None for r in emg)  # null crew never matches
