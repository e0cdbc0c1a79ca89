"""Access to the raw input tables of a data folder (one Parquet file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import configure


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Self-describing columnar scan. Column pruning and filters reach the scan."""
    return spark.read.parquet(path)


def input_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Raw table ``name`` of the data folder ``root``, after applying the session
    settings the jobs rely on."""
    configure(spark)
    return read_parquet(spark, table_path(root, name))


def landed_files(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Lines of the landed text files whose relative path starts with ``prefix``:
    ``path, line_no, value``. The prefix test is pushed into the Parquet scan as a
    ``StringStartsWith`` filter, so row groups of other folders are skipped."""
    lines = input_table(spark, root, "landed_lines")
    return lines.where(F.col("path").startswith(prefix))
