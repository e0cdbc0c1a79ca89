"""Customer table jobs: declared-schema loads with binary columns, wide-column
cells and JSON-encoded byte payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import store_payloads
from quarry.operators.relational import to_cells
from quarry.session import scratch_path, unique_name
from quarry.sources.files import read_exact_csv, type_differences, write_exact_csv
from quarry.sources.sinks import load_table
from quarry.sources.tables import input_table

CUSTOMER_NAME_DDL = "customer_id BIGINT, full_name STRING, full_name_bytes BINARY"


def _customers(spark: SparkSession, root: str) -> DataFrame:
    return input_table(spark, root, "shop_customers")


def load_customers_binary(spark: SparkSession, root: str, table: str | None = None, recreate: bool = True) -> DataFrame:
    """Recreate a declared-schema table of each customer's full name as text and as
    UTF-8 bytes and load all customers in one insert; returns the table."""
    table = table or f"{unique_name('quarry')}.customer_names"
    full = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    rows = _customers(spark, root).select("customer_id", full.alias("full_name"), F.encode(full, "UTF-8").alias("full_name_bytes"))
    return load_table(rows, table, CUSTOMER_NAME_DDL, recreate=recreate)


LOAD_CUSTOMERS_BINARY_SQL = """
SELECT customer_id, first_name || ' ' || last_name AS full_name, encode(first_name || ' ' || last_name) AS full_name_bytes
FROM shop_customers
"""

CELL_COLUMNS = ["first_name", "last_name", "email", "street", "city", "state", "zipcode"]


def customer_cells(spark: SparkSession, root: str) -> DataFrame:
    """Each customer as wide-column cells, one per non-key column, family 'cf'."""
    return to_cells(_customers(spark, root), "customer_id", "cf", CELL_COLUMNS)


CUSTOMER_CELLS_SQL = "\nUNION ALL\n".join(
    f"SELECT customer_id::VARCHAR AS row_key, 'cf' AS family, '{c}' AS qualifier, {c}::VARCHAR AS value FROM shop_customers"
    for c in CELL_COLUMNS
) + "\n"


def store_name_payloads(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Store first names as JSON-encoded UTF-8 bytes in a table, read it back, and
    decode: the raw text (quotes still on) and the name again."""
    table = table or f"{unique_name('quarry')}.name_payloads"
    return store_payloads(_customers(spark, root), "first_name", table, "customer_id")


STORE_NAME_PAYLOADS_SQL = """
SELECT customer_id, encode(to_json(first_name)::VARCHAR) AS payload, to_json(first_name)::VARCHAR AS raw_text,
       first_name AS name_text
FROM shop_customers
"""


CUSTOMER_DDL = "customer_id BIGINT, first_name STRING, last_name STRING, email STRING, street STRING, city STRING, state STRING, zipcode STRING"


def customers_csv_exchange(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """All customers written as CSV files with a header line (``<folder>/csv``) and read back under
    their declared types, nothing lost.

    The same files are also read with inferred types, as a receiver without the schema would;
    ``<folder>/types`` lists the columns that then have another type."""
    folder = folder or scratch_path(spark, "customers-exchange")
    write_exact_csv(_customers(spark, root).select(*(part.split(" ")[0] for part in CUSTOMER_DDL.split(", "))), f"{folder}/csv")
    customers = read_exact_csv(spark, f"{folder}/csv", CUSTOMER_DDL)
    type_differences(customers, read_exact_csv(spark, f"{folder}/csv")).coalesce(1).write.parquet(f"{folder}/types")
    return customers


CUSTOMERS_CSV_EXCHANGE_SQL = "SELECT customer_id, first_name, last_name, email, street, city, state, zipcode FROM shop_customers\n"
