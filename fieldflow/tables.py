"""Reading the raw tables, with up-front column checks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class MissingInputError(RuntimeError):
    """A required input table or column is absent."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def require_columns(df: DataFrame, columns: list[str], what: str) -> DataFrame:
    """Fail before any row is read when ``df`` lacks one of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingInputError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def read_optional(spark: SparkSession, path: str, schema: T.StructType,
                  optional: bool) -> DataFrame:
    """Read a Parquet input; an absent optional input reads as empty.

    Only a missing path counts as absent.  Any other read error, and a missing
    path for an input that is not optional, is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if optional and (err.getCondition() or "").startswith("PATH_NOT_FOUND"):
            return spark.createDataFrame([], schema)
        if (err.getCondition() or "").startswith("PATH_NOT_FOUND"):
            raise MissingInputError(f"required input is missing: {path}") from err
        raise
