"""Physical plans: lookups broadcast, no Python in the main flow, filters pushed to scans."""

from fieldflow.operators.workload import attach_counts
from fieldflow.plans import enrich
from fieldflow.plans.context import WorkOrderRun
from fieldflow.plans.features import travel_stats
from fieldflow.schemas import COMMERCIAL
from tests.helpers import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enriching_moves_no_line(spark):
    run = WorkOrderRun(spark, data_dir("sf0.001"))
    own_steps = _plan(run.enriched(COMMERCIAL)).split("InMemoryRelation")[0]
    plan = _plan(run.enriched(COMMERCIAL))
    # four count tables and five lookup lists go to the lines
    assert plan.count("BroadcastHashJoin") >= 9 and "SortMergeJoin" not in own_steps
    assert "Exchange hashpartitioning" not in own_steps
    assert "Python" not in plan and "ArrowEval" not in plan


def test_enriching_one_feed_reads_only_that_feed(spark):
    run = enrich._one_feed(spark, data_dir("sf0.001"), COMMERCIAL)
    plan = _plan(run.enriched(COMMERCIAL))
    assert "commercial_orders" in plan and "emergency_orders" not in plan


def test_count_tables_give_the_same_columns_either_way(spark):
    run = WorkOrderRun(spark, data_dir("odd"))
    columns = ["channel", "crew", "city", "travel_start", "crew_orders_day", "crew_orders_month",
               "city_failed_day", "city_failed_month"]
    joined, sent = (attach_counts(run.repaired, run.workload, run.failures, broadcast).select(*columns)
                    for broadcast in (False, True))
    assert joined.exceptAll(sent).count() == sent.exceptAll(joined).count() == 0


def test_unified_read_prunes_columns(spark):
    unified = enrich.unified_orders(spark, data_dir("sf0.001"))
    narrow = unified.select("crew", "city").where("channel = 'COMERCIAL'")
    plan = _plan(narrow)
    assert "PushedFilters: [IsNotNull(channel), EqualTo(channel,COMERCIAL)]" in plan
    assert "ReadSchema: struct<crew:string,city:string,channel:string>" in plan


def test_statistics_leave_no_rows_in_memory(spark, tmp_path):
    before = set(spark.sparkContext._jsc.getPersistentRDDs())
    run = WorkOrderRun(spark, data_dir("sf0.001"), out_dir=str(tmp_path))
    assert travel_stats(run.features).first()["rows"] > 0
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= before
