"""Streaming sources: tables and folders of arriving files, text lines, JSON files
and topic message frames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.session import configure


def stream_parquet(spark: SparkSession, folder: str, glob: str | None = None, max_files: int | None = None, schema: StructType | None = None) -> DataFrame:
    """New Parquet files of ``folder`` (optionally only names matching ``glob``) as a
    stream. The schema is taken once from the files present (a footer read, no job)
    unless given, then pinned for the life of the query."""
    configure(spark)
    if schema is None:
        probe = spark.read.option("pathGlobFilter", glob).parquet(folder) if glob else spark.read.parquet(folder)
        schema = probe.schema
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def table_pattern(root: str, name: str) -> str:
    """Path of a raw table, written as a pattern with a single match. A stream accepts a
    pattern for a single file as well as for a folder of part files, to which more may come."""
    return f"{root.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Raw table ``name`` of the data folder ``root`` read as a stream: one file, or a
    folder whose new files are picked up."""
    return stream_parquet(spark, table_pattern(root, name), max_files=max_files)


def stream_lines(spark: SparkSession, folder: str, max_files: int | None = None, glob: str | None = None) -> DataFrame:
    """Lines of new text files in ``folder`` (files already present count as new on
    the first run), with ``path``, the file's path."""
    configure(spark)
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).select(F.col("_metadata.file_path").alias("path"), "value")


def stream_json(spark: SparkSession, folder: str, schema: StructType | str, max_files: int | None = None) -> DataFrame:
    """New JSON-lines files of ``folder`` with a declared schema (timestamps to the
    microsecond)."""
    from quarry.sources.sinks import TIMESTAMP_FORMAT

    configure(spark)
    reader = spark.readStream.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.json(folder)


def stream_topic(
    spark: SparkSession,
    source: str | Mapping[str, str],
    topic: str | None = None,
    starting: str = "earliest",
    glob: str | None = None,
) -> DataFrame:
    """Unbounded topic records as a message frame: a folder of Parquet message files,
    or Kafka options for a live broker (connector package required)."""
    if isinstance(source, str):
        frame = stream_parquet(spark, source, glob)
    else:
        configure(spark)
        reader = spark.readStream.format("kafka").options(**source).option("startingOffsets", starting)
        if topic is not None:
            reader = reader.option("subscribe", topic)
        frame = reader.load().select("key", "value", "topic", "partition", "offset", "timestamp")
    return frame.where(F.col("topic") == topic) if topic is not None else frame
