"""Writing order records: JSON folders, per-status folders, size-capped files,
bucketed and managed catalog tables. Each job writes, then returns what reading
the output back gives, so the write itself is what is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.orders import ORDER_SCHEMA
from quarry.session import scratch_path, unique_name
from quarry.sources.sinks import (
    read_files,
    rows_per_file,
    save_table,
    write_bucketed,
    write_capped,
    write_files,
    write_partitioned,
)
from quarry.sources.tables import input_table


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return input_table(spark, root, "order_records")


def write_orders_json(spark: SparkSession, root: str, target: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Write all order records as JSON lines into ``target`` (replacing what was there
    by default) and return the folder read back with the order schema."""
    target = target or scratch_path(spark, "orders-json")
    write_files(_orders(spark, root), target, "json", mode)
    return read_files(spark, target, "json", ORDER_SCHEMA)


def write_orders_partitioned(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write all order records with one folder per order status and return the folder
    read back (status restored from the folder names, as text)."""
    target = target or scratch_path(spark, "orders-by-status")
    write_partitioned(_orders(spark, root), target, "order_status", "parquet")
    schema = "order_id bigint, order_date timestamp, order_customer_id bigint, amount int, order_status string"
    return read_files(spark, target, "parquet", schema)


def write_orders_capped(spark: SparkSession, root: str, target: str | None = None, max_rows: int = 5000) -> DataFrame:
    """Write all order records with at most ``max_rows`` rows per file; one row per
    written file with its row count."""
    target = target or scratch_path(spark, "orders-capped")
    write_capped(_orders(spark, root), target, max_rows)
    return rows_per_file(spark, target).select("file_rows")


def write_orders_bucketed(spark: SparkSession, root: str, table: str | None = None, buckets: int = 4) -> DataFrame:
    """Save all order records as a catalog table hashed into ``buckets`` buckets by
    order id and return it read back."""
    table = table or f"{unique_name('quarry')}.orders_bucketed"
    return write_bucketed(_orders(spark, root), table, "order_id", buckets)


def save_orders_table(spark: SparkSession, root: str, table: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Save all order records as a managed Parquet table (its database created when
    missing) and return it read back by name."""
    table = table or f"{unique_name('quarry')}.orders"
    return save_table(_orders(spark, root), table, mode, "parquet")


SAVE_ORDERS_TABLE_SQL = "SELECT * FROM order_records\n"
WRITE_ORDERS_JSON_SQL = SAVE_ORDERS_TABLE_SQL
WRITE_ORDERS_BUCKETED_SQL = SAVE_ORDERS_TABLE_SQL
WRITE_ORDERS_PARTITIONED_SQL = "SELECT order_id, order_date, order_customer_id, amount, order_status FROM order_records\n"


def status_folder(spark: SparkSession, target: str, status: str) -> DataFrame:
    """Rows of one status from a per-status folder (only that folder is read)."""
    schema = "order_id bigint, order_date timestamp, order_customer_id bigint, amount int, order_status string"
    return read_files(spark, target, "parquet", schema).where(F.col("order_status") == status)
