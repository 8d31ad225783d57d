"""Raw order feeds: read, validate and parse into one line layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldflow.functions import commercial_order_number, occurrence_order_number, parse_feed_time
from fieldflow.schemas import COMMERCIAL, FEEDS, LINE_COLUMNS, TIME_COLUMNS, FeedSpec
from fieldflow.tables import read_optional, require_columns, table_path


def raw_schema(spec: FeedSpec) -> T.StructType:
    """Schema of a raw feed table: text columns plus source_file and loaded_at."""
    fields = [T.StructField(c, T.StringType()) for c in spec.required]
    fields += [T.StructField("source_file", T.StringType()),
               T.StructField("loaded_at", T.TimestampNTZType())]
    return T.StructType(fields)


def read_raw_feed(spark: SparkSession, path: str, spec: FeedSpec,
                  optional: bool = False) -> DataFrame:
    """Read one raw feed, checking its eleven required columns before any row."""
    raw = read_optional(spark, path, raw_schema(spec), optional)
    return require_columns(raw, spec.required + ["source_file", "loaded_at"], spec.table)


def to_lines(raw: DataFrame, spec: FeedSpec, raw_values: bool = False,
             source: tuple[str, ...] = ("source_file", "loaded_at")) -> DataFrame:
    """Shared names, channel tag, parsed times and order numbers; every line kept.

    ``source`` names the columns that tell where a line came from.  With ``raw_values`` the eleven raw texts also travel along as one struct,
    for jobs that identify a visit by its values as delivered.
    """
    df = raw.withColumnsRenamed(spec.renames) if spec.renames else raw
    kept = F.struct(*[F.col(c) for c in ["crew", "order_ref", "city", "order_type",
                                         "order_subtype", "outcome", *TIME_COLUMNS]])
    ref = F.col("order_ref")
    order_no = (commercial_order_number(ref) if spec.channel == COMMERCIAL
                else occurrence_order_number(ref))
    cols = {
        "channel": F.lit(spec.channel),
        "crew": F.col("crew"),
        "order_ref": ref,
        "order_no": order_no,
        "city": F.col("city"),
        "order_type": F.col("order_type"),
        "order_subtype": F.col("order_subtype"),
        "outcome": F.col("outcome"),
        **{c: parse_feed_time(F.col(c)) for c in TIME_COLUMNS},
        **{c: F.col(c).cast("timestamp_ntz") if c.endswith("loaded_at") else F.col(c) for c in source},
    }
    out = [cols[c].alias(c) for c in [*LINE_COLUMNS[:-2], *source]]
    return df.select(*out, kept.alias("raw_values")) if raw_values else df.select(*out)


def feed_paths(data_dir: str) -> dict[str, str]:
    return {spec.channel: table_path(data_dir, spec.table) for spec in FEEDS}


def read_lines(spark: SparkSession, paths: dict[str, str],
               optional: frozenset[str] = frozenset(), raw_values: bool = False) -> DataFrame:
    """Both feeds as parsed lines, unioned by name.

    ``paths`` maps channel to the feed's Parquet path; channels listed in
    ``optional`` read as empty when their path is absent.
    """
    parts = [to_lines(read_raw_feed(spark, paths[s.channel], s, s.channel in optional), s,
                      raw_values)
             for s in FEEDS if s.channel in paths]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
