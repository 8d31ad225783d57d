"""Streaming ingest, maintained counts, watermarked KPIs and incremental loads.

Feed lines here are made up for the test; they arrive in two waves with a stop
and a restart of each stream in between.
"""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from fieldflow.operators.repair import mean_gap, repair_lines
from fieldflow.operators.workload import city_failures, crew_workload
from fieldflow.schemas import COMMERCIAL_FEED
from fieldflow.sources.feeds import raw_schema, to_lines
from fieldflow.streaming.counts import read_counts, start_count_maintenance
from fieldflow.streaming.kpis import start_daily_city_kpis


def _raw(i, day, source, travel=True, late=False):
    crew = "PIR0001" if i % 5 == 0 else f"PRI000{i % 3}"
    outcome = "NÃO EFETIVA" if i % 4 == 0 else ("EFETIVA" if i % 7 else None)
    req = f"2024-01-{day:02d} 08:{i % 60:02d}:00"
    start = f"2024-01-{day:02d} 09:{i % 60:02d}:00" if travel else None
    return (crew, str(1000 + i % 17), "CIDADE" if i % 2 else "OUTRA", "T", "S", outcome, req,
            start, f"2024-01-{day:02d} 10:00:00", None, None, source,
            dt.datetime(2024, 2, 1) if late else dt.datetime(2024, 1, day, 23))


def _waves(spark):
    first = [_raw(i, 1 + i % 5, f"e{i % 3}", travel=i % 6 != 0) for i in range(60)]
    second = [_raw(i, 6 + i % 5, f"f{i % 2}", travel=i % 4 != 0) for i in range(60, 100)]
    second += [r[:11] + ("g",) + r[12:] for r in first[:5]]  # re-delivered in a new extract
    schema = raw_schema(COMMERCIAL_FEED)
    return spark.createDataFrame(first, schema), spark.createDataFrame(second, schema)


def _listed(spark):
    return spark.createDataFrame([("CIDADE",)], "listed_city string")


def _run_waves(spark, start):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    waves = _waves(spark)
    for k, wave in enumerate(waves):
        wave.repartition(3).write.parquet(f"{landing}/COMERCIAL/w{k}")
        start(work, {"COMERCIAL": f"{landing}/COMERCIAL/w*"}).awaitTermination()
    return work, waves[0].unionByName(waves[1])


def _batch_lines(raw):
    return to_lines(raw, COMMERCIAL_FEED)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stream_counts_equal_batch(spark):
    listed = _listed(spark)

    def start(work, landing):
        return start_count_maintenance(spark, landing, listed, f"{work}/state", f"{work}/res",
                                       f"{work}/ckpt", max_files_per_trigger=2)

    work, raw = _run_waves(spark, start)
    lines = _batch_lines(raw)
    repaired = repair_lines(lines, listed, mean_gap(lines))
    assert _rows(read_counts(spark, f"{work}/res", "crew_workload")) == _rows(crew_workload(repaired))
    assert _rows(read_counts(spark, f"{work}/res", "city_failures")) == _rows(city_failures(repaired))


def test_watermark_closes_days_and_drops_late_lines(spark):
    listed = _listed(spark)
    work = tempfile.mkdtemp(prefix="kpi-")
    landing = f"{work}/landing/COMERCIAL"
    schema = raw_schema(COMMERCIAL_FEED)
    early = [_raw(i, 1 + i % 3, "a") for i in range(30)]
    later = [_raw(i, 20, "b") for i in range(10)]
    late = [_raw(i, 2, "c", late=True) for i in range(5)]  # day 2 arrives after day 20

    def run():
        start_daily_city_kpis(spark, {"COMERCIAL": f"{landing}/w*"}, listed, f"{work}/out",
                              f"{work}/ckpt", lateness="2 days").awaitTermination()

    for k, rows in enumerate([early, later, late]):
        spark.createDataFrame(rows, schema).write.parquet(f"{landing}/w{k}")
        run()
    out = spark.read.parquet(f"{work}/out")
    days = {r.day for r in out.collect()}
    assert days == {dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)}
    day2 = out.where(F.col("day") == dt.date(2024, 1, 2)).agg(F.sum("lines")).first()[0]
    assert day2 == 10  # the five late lines were dropped


def _sheet(spark):
    lists = ["crew", "city", "outcome", "service_type", "service_subtype", "complaint", "cause"]
    labels = {"crew": ["PRI0000", "PRI0001", "PRI0002"], "city": ["CIDADE - GO", "OUTRA"],
              "outcome": ["NÃO EFETIVA", "EFETIVA"], "service_type": ["T"],
              "service_subtype": ["S"], "complaint": ["S"], "cause": ["T"]}
    rows = []
    for i in range(3):
        row = []
        for name in lists:
            vals = labels[name]
            row += [i + 1 if i < len(vals) else None, vals[i] if i < len(vals) else None]
        rows.append(tuple(row))
    schema = ", ".join(f"{n}_id bigint, {n} string" for n in lists)
    return spark.createDataFrame(rows, schema)


def _break(spark, folder, rows):
    """What a stop in the middle of a commit leaves: some rows and no record of them."""
    rows.limit(7).write.mode("overwrite").parquet(folder)
