"""The unified table from feeds as they are delivered: workbooks or CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldflow.plans.context import WorkOrderRun
from fieldflow.plans.expected_sql import WITH_UNIFIED
from fieldflow.schemas import COMMERCIAL_FEED, EMERGENCY_FEED, FEEDS
from fieldflow.sources.csv_feeds import read_csv_feed
from fieldflow.sources.feeds import to_lines
from fieldflow.sources.workbooks import (
    decode_lookup_sheet,
    decode_workbooks,
    rejected_workbooks,
    workbook_lines,
)


def unified_from_workbooks(spark: SparkSession, feed_files: DataFrame, lookup_files: DataFrame,
                           out_dir: str) -> DataFrame:
    """The unified table of all readable feed workbooks, written and read back.

    ``feed_files`` and ``lookup_files`` are (path, content) listings.  Feed
    workbooks that are damaged or lack a header give no lines; they are listed
    with the reason under ``rejected_workbooks``.  Gaps and counts come from the
    workbooks' own lines, so it does not matter how lines are spread over files.
    """
    sheet = decode_lookup_sheet(lookup_files)
    decoded = decode_workbooks(feed_files).persist()
    rejected_workbooks(decoded).write.mode("overwrite").parquet(f"{out_dir}/rejected_workbooks")
    run = WorkOrderRun(spark, "", lines=workbook_lines(decoded), sheet=sheet, out_dir=out_dir)
    unified = run.write_unified()
    run.release()
    decoded.unpersist()
    return unified


def unified_from_csv(spark: SparkSession, paths: dict[str, str], sheet: DataFrame,
                     out_dir: str) -> DataFrame:
    """The unified table of feeds in ';' CSV files, written and read back.

    ``paths`` leads from each channel to its file or folder.  Empty text counts as
    null.  A file that lacks a required column fails the job before rows are read.
    """
    parts = [to_lines(read_csv_feed(spark, paths[spec.channel], spec), spec)
             for spec in FEEDS if spec.channel in paths]
    lines = parts[0]
    for part in parts[1:]:
        lines = lines.unionByName(part)
    run = WorkOrderRun(spark, "", lines=lines, sheet=sheet, out_dir=out_dir)
    unified = run.write_unified()
    run.release()
    return unified


_WITHOUT_EMPTY_TEXT = ",\n".join(
    f"{spec.table} AS (SELECT * REPLACE ("
    + ", ".join(f"nullif({c}, '') AS {c}" for c in spec.required) + f") FROM main.{spec.table})"
    for spec in (COMMERCIAL_FEED, EMERGENCY_FEED))
UNIFIED_FROM_CSV_SQL = (f"WITH {_WITHOUT_EMPTY_TEXT},\n"
                        f"{WITH_UNIFIED.removeprefix('WITH ')} SELECT * FROM unified")
