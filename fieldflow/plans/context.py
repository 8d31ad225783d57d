"""One refresh over a data folder: the shared, lazily built stages."""

from __future__ import annotations

import datetime as dt
import os
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.operators.features import training_features
from fieldflow.operators.lookups import attach_ids
from fieldflow.operators.repair import mean_gap, repair_lines
from fieldflow.operators.workload import (
    attach_counts,
    city_failures,
    counts_are_small,
    crew_workload,
)
from fieldflow.schemas import (
    CHANNEL_IDS,
    COMMERCIAL,
    EMERGENCY,
    ENRICHED_COLUMNS,
    FEEDS,
    UNIFIED_COLUMNS,
)
from fieldflow.session import output_root
from fieldflow.sources.feeds import feed_paths, read_lines
from fieldflow.sources.lookup import listed_city_names, lookup_dimensions, sheet_is_small
from fieldflow.tables import require_columns, table_path

# Stage outputs written by this process, keyed by the raw inputs' identity and
# the output folder; a later job over unchanged inputs reads them back instead
# of rebuilding them.
_WRITTEN: dict = {}

# Evaluation date the shipped jobs are pinned to, so that every rerun of a job
# gives the same rows; pass ``as_of`` to evaluate against another date.
DEFAULT_AS_OF = dt.date(2024, 1, 15)


class WorkOrderRun:
    """Stages of one refresh, built once and shared by the jobs that need them.

    ``paths`` maps a channel to its raw feed; ``optional`` names channels that
    read as empty when absent.  Feeds and a lookup sheet delivered in another
    form come as ``lines`` (parsed, both channels) and ``sheet`` instead.
    Outputs go under ``out_dir``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, *, paths: dict | None = None,
                 optional: frozenset = frozenset(), lookup_path: str | None = None,
                 out_dir: str | None = None, as_of: dt.date = DEFAULT_AS_OF,
                 lines: DataFrame | None = None, sheet: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.paths = paths or feed_paths(data_dir)
        self.given_lines, self.given_sheet = lines, sheet
        self.optional = frozenset(optional)
        self.lookup_path = lookup_path or table_path(data_dir, "lookup_sheet")
        self.out_dir = out_dir or output_root(spark, data_dir)
        self.as_of = as_of

    def fingerprint(self):
        """Identity of the raw inputs (path, size, modification time), or None.

        None when an input is not a local path; nothing is then reused.
        """
        if self.given_lines is not None or self.given_sheet is not None:
            return None
        parts = []
        for path in [*sorted(self.paths.values()), self.lookup_path]:
            if not os.path.exists(path):
                return None
            files = [path] if os.path.isfile(path) else sorted(
                os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs)
            parts += [(f, os.path.getsize(f), os.path.getmtime(f)) for f in files]
        return tuple(parts), tuple(sorted(self.optional))

    def release(self) -> None:
        """Drop the cached lines and counts once the unified table is written."""
        for stage in (self.workload, self.failures, self.repaired, self.lines):
            stage.unpersist()

    # -- inputs --------------------------------------------------------------
    @cached_property
    def lines(self) -> DataFrame:
        """Both feeds parsed into one line layout (columns checked up front).

        Stored feeds are not kept in memory: the mean gap parses only two of
        their columns.  Given lines may be costly to decode, so those are kept.
        """
        if self.given_lines is not None:
            return self.given_lines.persist(StorageLevel.MEMORY_AND_DISK)
        return read_lines(self.spark, self.paths, self.optional)

    @cached_property
    def sheet(self) -> DataFrame:
        if self.given_sheet is not None:
            return self.given_sheet
        return self.spark.read.parquet(self.lookup_path)

    @cached_property
    def dims(self) -> DataFrame:
        return lookup_dimensions(self.sheet)

    @cached_property
    def broadcast_dims(self) -> bool:
        return sheet_is_small(self.sheet)

    # -- repair --------------------------------------------------------------
    @cached_property
    def gaps(self) -> DataFrame:
        return mean_gap(self.lines)

    @cached_property
    def repaired(self) -> DataFrame:
        """Repaired lines, persisted once for the counts and lookups that follow."""
        out = repair_lines(self.lines, listed_city_names(self.sheet), self.gaps,
                           self.broadcast_dims)
        return out.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def workload(self) -> DataFrame:
        return crew_workload(self.repaired)

    @cached_property
    def failures(self) -> DataFrame:
        return city_failures(self.repaired)

    @cached_property
    def broadcast_counts(self) -> bool:
        """Whether the count tables, computed once here, are small enough to go to the lines."""
        self.workload.persist(StorageLevel.MEMORY_AND_DISK)
        self.failures.persist(StorageLevel.MEMORY_AND_DISK)
        return counts_are_small(self.workload, self.failures)

    # -- enrich and unify ----------------------------------------------------
    def enriched(self, channel: str) -> DataFrame:
        """One feed's enriched lines in the 21 exported columns (not written)."""
        spec = next(s for s in FEEDS if s.channel == channel)
        counted = attach_counts(self.repaired.where(F.col("channel") == channel),
                                self.workload, self.failures, self.broadcast_counts)
        return attach_ids(counted, self.dims, spec, self.broadcast_dims).select(*ENRICHED_COLUMNS)

    def write_enriched(self, channel: str) -> DataFrame:
        name = "commercial_enriched" if channel == COMMERCIAL else "emergency_enriched"
        path = f"{self.out_dir}/{name}"
        self.enriched(channel).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def unified_frame(self) -> DataFrame:
        """Both enriched feeds tagged by channel, in the 23 unified columns."""
        parts = [self.enriched(ch).withColumns({
            "channel": F.lit(ch),
            "channel_id": F.lit(CHANNEL_IDS[ch]).cast("bigint"),
        }) for ch in (COMMERCIAL, EMERGENCY) if ch in self.paths]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*UNIFIED_COLUMNS)

    def _remember_unified(self, path: str) -> DataFrame:
        key = self.fingerprint()
        if key is not None:
            _WRITTEN[(key, self.out_dir, "unified")] = path
        self.__dict__["unified"] = require_columns(
            self.spark.read.parquet(path), UNIFIED_COLUMNS, "unified orders")
        return self.__dict__["unified"]

    def write_unified(self) -> DataFrame:
        """Write the unified table (replacing earlier output) and read it back."""
        path = f"{self.out_dir}/unified_orders"
        self.unified_frame().write.mode("overwrite").parquet(path)
        self.release()
        return self._remember_unified(path)

    def unified_from_written(self) -> DataFrame:
        """The unified table built from the enriched feeds already written by this run."""
        parts = []
        for ch, name in ((COMMERCIAL, "commercial_enriched"), (EMERGENCY, "emergency_enriched")):
            if ch in self.paths:
                parts.append(self.spark.read.parquet(f"{self.out_dir}/{name}").withColumns({
                    "channel": F.lit(ch), "channel_id": F.lit(CHANNEL_IDS[ch]).cast("bigint")}))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        path = f"{self.out_dir}/unified_orders"
        out.select(*UNIFIED_COLUMNS).write.mode("overwrite").parquet(path)
        return self._remember_unified(path)

    @cached_property
    def unified(self) -> DataFrame:
        """The unified table as stored: written once, then read back.

        Reading the written table back cuts the lineage, so the feature and
        model stages start from stored data rather than from the raw feeds.
        When this process already wrote it from unchanged inputs, that table is
        read instead of being rebuilt.
        """
        key = self.fingerprint()
        path = _WRITTEN.get((key, self.out_dir, "unified")) if key is not None else None
        if path and os.path.exists(path):
            return require_columns(self.spark.read.parquet(path), UNIFIED_COLUMNS,
                                   "unified orders")
        return self.write_unified()

    # -- features ------------------------------------------------------------
    @cached_property
    def features(self) -> DataFrame:
        """Training features, derived row by row from the columns of the stored table that a job needs."""
        return training_features(self.unified, self.as_of)


def run_for(spark: SparkSession, data_dir: str) -> WorkOrderRun:
    return WorkOrderRun(spark, data_dir)


__all__ = ["DEFAULT_AS_OF", "WorkOrderRun", "run_for"]
