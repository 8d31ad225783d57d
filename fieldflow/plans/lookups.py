"""Lookup-sheet jobs: the used lists, their repeated labels and feed coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.plans.context import WorkOrderRun
from fieldflow.plans.expected_sql import DIMENSIONS, WITH_REPAIRED
from fieldflow.schemas import EMERGENCY, FEEDS


def lookup_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven used lookup lists as (dimension, label, id), each written as its own table.

    The lists are written partitioned by dimension, one small folder per list,
    replacing earlier output; the job returns them read back.
    """
    run = WorkOrderRun(spark, data_dir)
    path = f"{run.out_dir}/lookup_dimensions"
    run.dims.write.mode("overwrite").partitionBy("dimension").parquet(path)
    return spark.read.parquet(path).select("dimension", "label", "id")


LOOKUP_DIMENSIONS_SQL = DIMENSIONS


def lookup_duplicate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels listed more than once in a used list, with their IDs ascending."""
    dims = WorkOrderRun(spark, data_dir).dims
    return (dims.groupBy("dimension", "label")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.sort_array(F.collect_set("id")).alias("ids"))
            .where(F.col("occurrences") > 1))


LOOKUP_DUPLICATE_LABELS_SQL = f"""
WITH dims AS ({DIMENSIONS})
SELECT dimension, label, CAST(count(*) AS BIGINT) AS occurrences,
       list_sort(list(DISTINCT id)) AS ids
FROM dims GROUP BY dimension, label HAVING count(*) > 1
"""


def lookup_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed values that match no label of their lookup list, per feed and dimension.

    Each repaired line fans out to its five (dimension, value) pairs; the
    distinct pairs are anti-joined with the broadcast lists.
    """
    run = WorkOrderRun(spark, data_dir)
    pairs = None
    for spec in FEEDS:
        mapping = [("crew", "crew"), ("city", "city"), ("outcome", "outcome"),
                   (spec.type_dimension, "order_type"), (spec.subtype_dimension, "order_subtype")]
        rows = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("value"))
                         for d, c in mapping])
        part = (run.repaired.where(F.col("channel") == spec.channel)
                .select("channel", F.inline(rows)))
        pairs = part if pairs is None else pairs.unionByName(part)
    counts = pairs.groupBy("channel", "dimension", "value").agg(F.count(F.lit(1)).alias("lines"))
    labels = run.dims.select("dimension", F.col("label").alias("value")).distinct()
    unmatched = counts.join(F.broadcast(labels) if run.broadcast_dims else labels,
                            ["dimension", "value"], "left_anti")
    return unmatched.select(
        "channel", "dimension", "value", "lines",
        (~((F.col("channel") == EMERGENCY) & (F.col("dimension") == "cause"))).alias("dropped"))


LOOKUP_COVERAGE_AUDIT_SQL = f"""
{WITH_REPAIRED},
dims AS ({DIMENSIONS}),
pairs AS (
  SELECT channel, 'crew' AS dimension, crew AS value FROM repaired
  UNION ALL SELECT channel, 'city', city FROM repaired
  UNION ALL SELECT channel, 'outcome', outcome FROM repaired
  UNION ALL SELECT channel, CASE channel WHEN 'COMERCIAL' THEN 'service_type' ELSE 'cause' END,
                   order_type FROM repaired
  UNION ALL SELECT channel, CASE channel WHEN 'COMERCIAL' THEN 'service_subtype' ELSE 'complaint' END,
                   order_subtype FROM repaired
)
SELECT channel, dimension, value, CAST(count(*) AS BIGINT) AS lines,
       NOT (channel = 'EMERGENCIAL' AND dimension = 'cause') AS dropped
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM dims d WHERE d.dimension = p.dimension AND d.label = p.value)
GROUP BY channel, dimension, value
"""
