"""User functions: adding a column from a user's scalar function, and making a
function callable from SQL.

Prefer SQL-bodied functions (``register_sql_function``): the analyzer inlines
them, so they stay JVM-side inside whole-stage codegen. A Python function is called
row by row in a Python worker, with Arrow batches between it and the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def python_function(fn: Callable[..., object], return_type: str) -> Callable[..., Column]:
    """A Python function as a column function. Values travel in Arrow batches and keep
    their type (large integers beside nulls, NaN); ``fn`` runs once per row and gets nulls
    as ``None``."""
    return F.udf(fn, return_type, useArrow=True)


def apply_function(df: DataFrame, name: str, fn: Callable[..., object], return_type: str, *cols: str) -> DataFrame:
    """Add column ``name`` computed by the user's scalar function over ``cols``."""
    return df.withColumn(name, python_function(fn, return_type)(*[F.col(c) for c in cols]))


def register_function(spark: SparkSession, name: str, fn: Callable[..., object], return_type: str) -> Callable[..., Column]:
    """Register a Python scalar function under ``name`` for SQL and ``expr`` use."""
    return spark.udf.register(name, python_function(fn, return_type))


def register_sql_function(spark: SparkSession, name: str, params: str, return_type: str, body: str) -> None:
    """Create a temporary SQL function ``name(params) RETURNS return_type RETURN body``.
    It is listed in the session catalog and inlined into the plans that call it."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {return_type} RETURN {body}")


def function_listed(spark: SparkSession, name: str) -> bool:
    """Whether ``name`` is a function of the session catalog."""
    return spark.catalog.functionExists(name)
