"""Order feeds delivered as ';'-separated CSV files."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.schemas import FeedSpec
from fieldflow.sources.csv_io import BOM, READ_OPTIONS
from fieldflow.sources.workbooks import REQUIRED_HEADERS
from fieldflow.tables import MissingInputError

# One character per byte, so that no byte is lost before ``utf8_text`` has seen it.
BYTE_ENCODING = "ISO-8859-1"
REPLACEMENT = "�"


def utf8_text(c: Column) -> Column:
    """Text read byte by byte, as UTF-8; bytes that are not UTF-8 are dropped, empty text is null."""
    text = F.encode(c, BYTE_ENCODING).cast("string")
    valid = F.when(F.is_valid_utf8(text), text).otherwise(
        F.replace(F.make_valid_utf8(text), F.lit(REPLACEMENT), F.lit("")))
    return F.nullif(valid, F.lit(""))


def header_lines(spark: SparkSession, path: str, names: list[str]) -> dict[str, list[str]]:
    """Files under ``path`` by their header line.

    A header line is one that holds all ``names``; empty files have none and are
    left out.  A file without such a line lacks a column, which fails the job
    before any row is parsed.
    """
    holds_all = F.lit(True)
    for name in names:
        holds_all = holds_all & F.contains("value", F.lit(name))
    found = (spark.read.text(path).where(holds_all)
             .groupBy(F.col("_metadata.file_path").alias("file"))
             .agg(F.first("value").alias("header")).collect())
    files = spark.read.format("binaryFile").load(path).where("length > 0").select(
        "_metadata.file_path").distinct().collect()
    lacking = {row.file_path for row in files} - {row.file for row in found}
    if lacking:
        raise MissingInputError(f"required columns {', '.join(names)} are not all in {min(lacking)}")
    groups = defaultdict(list)
    for row in found:
        groups[row.header.strip()].append(row.file)
    return groups


def read_csv_feed(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """A feed's files in the layout of its raw table, every value as text.

    Columns are found by header name, whatever their order in each file; others
    are ignored.  Values may hold separators, quotes and line breaks, so a file is
    read by one task.
    """
    headers = REQUIRED_HEADERS[spec.channel]
    options = READ_OPTIONS | {"encoding": BYTE_ENCODING}
    parts = []
    for files in header_lines(spark, path, headers).values():
        raw = spark.read.options(**options).csv(files)
        mark = BOM.encode("utf-8").decode(BYTE_ENCODING)
        raw = raw.toDF(*(name.removeprefix(mark).strip('"') for name in raw.columns))
        missing = [name for name in headers if name not in raw.columns]
        if missing:
            raise MissingInputError(f"{files[0]} lacks required columns: {', '.join(missing)}")
        parts.append(raw.select(
            *(utf8_text(F.col(f"`{header}`")).alias(name)
              for header, name in zip(headers, spec.required)),
            F.col("_metadata.file_path").alias("source_file"),
            F.lit(None).cast("timestamp_ntz").alias("loaded_at")))
    if not parts:
        raise MissingInputError(f"no file under {path} has a header")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
