"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_path


def row_key(id_col: str, text_col: str) -> Column:
    """Identifies a row by id and text, so that rows which share an id (or have none)
    are still told apart; rows equal in both are interchangeable."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it (in any case)."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def without_rows(docs: DataFrame, dropped: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents whose row key is not in ``dropped`` (one column), all columns unchanged."""
    name = free_name(docs, "dropped_row")
    return docs.join(dropped.toDF(name), row_key(id_col, text_col).eqNullSafe(F.col(name)), "left_anti")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back: cuts the lineage, and
    the rows survive lost executors."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
