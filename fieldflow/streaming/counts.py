"""Crew workload and city failure counts maintained while extracts stream in.

Distinct counts cannot be merged from per-batch counts, and lines whose
travel start is filled from the feed's mean gap move between periods as that
mean changes.  So each micro-batch stores a compact state: the distinct count
keys it contributes (keys with a known travel start are kept by month, keys
to be filled keep their request time) and its share of the mean gap.  Then
only the months touched by the batch, or by filled keys whose day moved with
the new mean gap, are recounted from the state; other months are carried
over from the previous version of the count tables.

State and count tables are written per batch id, so a batch replayed after a
restart overwrites its own output instead of adding to it; with the stream's
checkpoint every line is counted exactly once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldflow.functions import day_bucket, month_bucket
from fieldflow.functions.times import microseconds_between
from fieldflow.operators.repair import fix_names
from fieldflow.operators.workload import distinct_orders_by
from fieldflow.schemas import OUTCOME_FAILED
from fieldflow.streaming.ingest import stream_lines

COUNT_TABLES = {"crew_workload": ("crew", "orders"), "city_failures": ("city", "failed_orders")}
KEY_COLUMNS = ["channel", "crew", "city", "order_no", "failed"]


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder, or None when nothing readable was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if (err.getCondition() or "").startswith(("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise


class CountState:
    """foreachBatch handler: per-batch state, then the touched months recounted."""

    def __init__(self, spark: SparkSession, listed_cities: DataFrame, state_dir: str,
                 result_dir: str):
        self.spark = spark
        self.listed = listed_cities
        self.state = state_dir.rstrip("/")
        self.results = result_dir.rstrip("/")

    # -- state ---------------------------------------------------------------
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fixed = fix_names(batch, self.listed)
        both = F.col("requested_at").isNotNull() & F.col("travel_start").isNotNull()
        gap = microseconds_between(F.col("requested_at"), F.col("travel_start"))
        (fixed.groupBy("channel")
         .agg(F.count_if(both).alias("pairs"),
              F.sum(F.when(both, gap.cast("decimal(38,0)"))).alias("gap_sum"))
         .write.mode("overwrite").parquet(f"{self.state}/gap/batch={batch_id}"))
        keys = fixed.where(F.col("crew").isNotNull() | F.col("city").isNotNull()).select(
            *KEY_COLUMNS[:-1], (F.col("outcome") == F.lit(OUTCOME_FAILED)).alias("failed"),
            "travel_start", "requested_at")
        fixed_keys = (keys.where(F.col("travel_start").isNotNull())
                      .select(*KEY_COLUMNS, day_bucket(F.col("travel_start")).alias("start_day"))
                      .distinct().withColumn("month", F.trunc("start_day", "month"))
                      .persist())
        fixed_keys.write.mode("overwrite").partitionBy("month").parquet(
            f"{self.state}/fixed/batch={batch_id}")
        (keys.where(F.col("travel_start").isNull() & F.col("requested_at").isNotNull())
         .select(*KEY_COLUMNS, "requested_at").distinct()
         .write.mode("overwrite").parquet(f"{self.state}/filled/batch={batch_id}"))
        self.refresh(batch_id, fixed_keys.select("channel", "month"))
        fixed_keys.unpersist()

    def gaps(self, upto: int) -> DataFrame:
        """Mean gap per channel over batches up to ``upto``."""
        parts = self.spark.read.parquet(f"{self.state}/gap").where(F.col("batch") <= upto)
        return (parts.groupBy("channel")
                .agg(F.sum("pairs").alias("pairs"), F.sum("gap_sum").alias("gap_sum"))
                .select("channel", F.expr("CAST(gap_sum div pairs AS BIGINT)").alias("gap_us")))

    def _filled(self, keys: DataFrame, upto: int, name: str) -> DataFrame:
        return (keys.join(F.broadcast(self.gaps(upto).withColumnRenamed("gap_us", "_gap")),
                          "channel", "left")
                .withColumn(name, F.timestamp_add("MICROSECOND", F.col("_gap"),
                                                  F.col("requested_at")))
                .drop("_gap"))

    # -- counts --------------------------------------------------------------
    def refresh(self, batch_id: int, batch_months: DataFrame) -> None:
        """Recount the months touched by ``batch_id`` and carry the others over."""
        filled_all = self.spark.read.parquet(f"{self.state}/filled").where(
            F.col("batch") <= batch_id)
        now = self._filled(filled_all, batch_id, "travel_start")
        touched = [now.where(F.col("batch") == batch_id)
                   .select("channel", month_bucket(F.col("travel_start")).alias("month")),
                   batch_months]
        if batch_id > 0:
            moved = (self._filled(now, batch_id - 1, "_before")
                     .where(~day_bucket(F.col("_before")).eqNullSafe(day_bucket(F.col("travel_start")))))
            touched += [moved.select("channel", month_bucket(F.col("_before")).alias("month")),
                        moved.select("channel", month_bucket(F.col("travel_start")).alias("month"))]
        affected = touched[0]
        for t in touched[1:]:
            affected = affected.unionByName(t)
        # One row per (channel, month) touched: at most channels x months.
        months = [(r.channel, r.month) for r in affected.where(F.col("month").isNotNull())
                  .distinct().collect()]
        month_values = sorted({m for _, m in months})
        pairs = self.spark.createDataFrame(months, "channel string, month date")
        refilled = (now.withColumn("month", month_bucket(F.col("travel_start")))
                    .join(F.broadcast(pairs), ["channel", "month"], "left_semi")
                    .select(*KEY_COLUMNS, "travel_start"))
        stored = _read(self.spark, f"{self.state}/fixed")
        keys = refilled
        if stored is not None:
            # Month is a partition column, so only the touched months are read.
            fixed = (stored.where((F.col("batch") <= batch_id) & F.col("month").isin(month_values))
                     .join(F.broadcast(pairs), ["channel", "month"], "left_semi")
                     .withColumn("travel_start", F.col("start_day").cast("timestamp_ntz"))
                     .select(*KEY_COLUMNS, "travel_start"))
            keys = fixed.unionByName(refilled)
        keys = keys.persist()
        for name, (key, value) in COUNT_TABLES.items():
            source = keys.where(F.col("failed")) if name == "city_failures" else keys
            recounted = distinct_orders_by(source, key, value)
            previous = self._latest(name, batch_id)
            if previous is not None:
                kept = (previous.withColumn("month", F.trunc("period", "month"))
                        .join(F.broadcast(pairs), ["channel", "month"], "left_anti")
                        .select(*recounted.columns))
                recounted = kept.unionByName(recounted)
            recounted.write.mode("overwrite").parquet(
                f"{self.results}/{name}/version={batch_id}")
        keys.unpersist()

    def _latest(self, name: str, before: int) -> DataFrame | None:
        table = _read(self.spark, f"{self.results}/{name}")
        if table is None:
            return None
        versions = [r.version for r in table.select("version").distinct().collect()
                    if r.version < before]
        if not versions:
            return None
        return table.where(F.col("version") == max(versions)).drop("version")


def start_count_maintenance(spark: SparkSession, landing: dict[str, str],
                            listed_cities: DataFrame, state_dir: str, result_dir: str,
                            checkpoint: str, available_now: bool = True,
                            max_files_per_trigger: int = 8) -> StreamingQuery:
    """Keep crew_workload and city_failures tables current as extract files arrive."""
    handler = CountState(spark, listed_cities, state_dir, result_dir)
    writer = (stream_lines(spark, landing, max_files_per_trigger).writeStream
              .foreachBatch(handler).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_counts(spark: SparkSession, result_dir: str, name: str) -> DataFrame:
    """The latest version of a maintained count table."""
    table = spark.read.parquet(f"{result_dir.rstrip('/')}/{name}")
    latest = table.agg(F.max("version")).first()[0]
    return table.where(F.col("version") == latest).drop("version")
