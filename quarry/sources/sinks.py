"""File and catalog sinks: plain, partitioned, size-capped and bucketed writes,
managed tables, declared-schema tables and bulk inserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path

# Timestamps in text formats keep all six fraction digits.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_files(df: DataFrame, path: str, format: str = "parquet", mode: str = "overwrite", **options: str) -> str:
    """Write ``df`` to ``path`` in ``format``; ``mode`` is overwrite, append,
    errorifexists or ignore. Text formats keep timestamps to the microsecond."""
    writer = df.write.format(format).mode(mode)
    if format in ("json", "csv"):
        writer = writer.option("timestampFormat", TIMESTAMP_FORMAT)
    writer.options(**options).save(path)
    return path


def read_files(spark: SparkSession, path: str, format: str = "parquet", schema: str | None = None, **options: str) -> DataFrame:
    """Read back what ``write_files`` wrote."""
    reader = spark.read.format(format)
    if format in ("json", "csv"):
        reader = reader.option("timestampFormat", TIMESTAMP_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.options(**options).load(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str] | str, format: str = "parquet", mode: str = "overwrite") -> str:
    """One sub-folder per value of ``by``; the files hold the other columns. A reader
    filtering on ``by`` only opens the matching folders."""
    by = [by] if isinstance(by, str) else list(by)
    writer = df.write.format(format).mode(mode).partitionBy(*by)
    if format in ("json", "csv"):
        writer = writer.option("timestampFormat", TIMESTAMP_FORMAT)
    writer.save(path)
    return path


def write_capped(df: DataFrame, path: str, max_rows: int = 5000, format: str = "parquet", mode: str = "overwrite") -> str:
    """Write with at most ``max_rows`` rows per output file (no extra shuffle: each
    task rolls over to a new file)."""
    df.write.format(format).mode(mode).option("maxRecordsPerFile", max_rows).save(path)
    return path


def rows_per_file(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Row count of every data file below ``path``."""
    files = spark.read.format(format).load(path).select(F.col("_metadata.file_path").alias("file"))
    return files.groupBy("file").agg(F.count(F.lit(1)).alias("file_rows"))


def ensure_database(spark: SparkSession, database: str) -> str:
    """Create ``database`` when missing, located below the shared work folder."""
    if not spark.catalog.databaseExists(database):
        location = scratch_path(spark, f"db-{database}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    return database


def save_table(df: DataFrame, name: str, mode: str = "overwrite", format: str = "parquet") -> DataFrame:
    """Save ``df`` as a managed table ``db.table`` (the database is created when
    missing) and return the table read back by name."""
    spark = df.sparkSession
    if "." in name:
        ensure_database(spark, name.split(".", 1)[0])
    df.write.format(format).mode(mode).saveAsTable(name)
    return spark.table(name)


def write_bucketed(df: DataFrame, name: str, by: str, n: int = 4, mode: str = "overwrite", format: str = "parquet") -> DataFrame:
    """Save ``df`` as a catalog table hashed into ``n`` buckets by ``by``; later joins
    and aggregations on ``by`` with the same bucket count need no shuffle."""
    spark = df.sparkSession
    if "." in name:
        ensure_database(spark, name.split(".", 1)[0])
    df.write.format(format).mode(mode).bucketBy(n, by).saveAsTable(name)
    return spark.table(name)


def table_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the tables of ``database``."""
    return [t.name for t in spark.catalog.listTables(database)]


def load_table(df: DataFrame, name: str, ddl: str, recreate: bool = True, format: str = "parquet") -> DataFrame:
    """Drop (when ``recreate``) and create table ``name`` with the declared ``ddl``
    schema, then insert all of ``df`` in one load, by position. Returns the table."""
    spark = df.sparkSession
    if "." in name:
        ensure_database(spark, name.split(".", 1)[0])
    if recreate:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {format}")
    df.write.insertInto(name, overwrite=False)
    return spark.table(name)


def replace_table(df: DataFrame, name: str, partition: str, format: str = "parquet") -> DataFrame:
    """Put ``df`` in place of all rows of table ``name``, partitioned by the column ``partition``
    (its last one); returns the table.

    The table is made once and only its rows are replaced, so the load can be repeated after
    any failure. Rows of one partition are written by as few tasks as their size allows."""
    spark = df.sparkSession
    if "." in name:
        ensure_database(spark, name.split(".", 1)[0])
    rows = df.select(*(c for c in df.columns if c != partition), partition)
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {format} PARTITIONED BY (`{partition}`)")
    rows.hint("rebalance", F.col(partition)).write.option("partitionOverwriteMode", "static").insertInto(name, overwrite=True)
    return spark.table(name)
