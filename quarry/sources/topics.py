"""Broker-style topic records as a *message frame*: ``key binary, value binary,
topic string, partition int, offset bigint, timestamp timestamp``.

The message jobs are written against the frame, so they run the same on a Kafka
source (``format("kafka")`` yields this schema) and on frames stored as Parquet.
The Kafka connector is not bundled with PySpark; pass ``kafka`` options only where
its package is on the classpath.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import configure

RECORD_ID = ["topic", "partition", "offset"]


def read_topic(
    spark: SparkSession,
    source: str | Mapping[str, str],
    topic: str | None = None,
    starting: str = "earliest",
) -> DataFrame:
    """Bounded read of a topic from ``starting`` to the current end.

    ``source`` is a Parquet path of a message frame, or Kafka options (with
    ``kafka.bootstrap.servers``) for a live broker."""
    configure(spark)
    if isinstance(source, str):
        frame = spark.read.parquet(source)
    else:
        reader = spark.read.format("kafka").options(**source).option("startingOffsets", starting)
        if topic is not None:
            reader = reader.option("subscribe", topic)
        frame = reader.load().select("key", "value", "topic", "partition", "offset", "timestamp")
    return frame.where(F.col("topic") == topic) if topic is not None else frame


def once_per_record(frame: DataFrame) -> DataFrame:
    """Drop redelivered copies: a record is identified by topic, partition and offset."""
    return frame.dropDuplicates(RECORD_ID)


def as_text(frame: DataFrame) -> DataFrame:
    """The frame with ``value`` decoded as UTF-8 text; the key stays bytes."""
    return frame.select("key", F.decode("value", "UTF-8").alias("value"), "topic", "partition", "offset", "timestamp")


def int_key(value: Column) -> Column:
    """4-byte big-endian two's complement of the low 32 bits of an integer."""
    low = value.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.unhex(F.lpad(F.hex(low), 8, "0"))


def key_to_int(key: Column) -> Column:
    """Inverse of ``int_key``: the signed 32-bit integer of a 4-byte key."""
    unsigned = F.conv(F.hex(key), 16, 10).cast("bigint")
    return F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned).cast("int")


def publish(messages: DataFrame, sink: str | Mapping[str, str], mode: str = "append") -> None:
    """Write ``key, value, topic`` messages to a Parquet message folder (partitioned
    by topic) or, given Kafka options, to a broker."""
    out = messages.select("key", F.col("value").cast("binary").alias("value"), "topic")
    if isinstance(sink, str):
        out.write.mode(mode).partitionBy("topic").parquet(sink)
    else:
        out.write.format("kafka").options(**sink).save()


def publish_keyed(df: DataFrame, key: str, value: Column, topic: str) -> DataFrame:
    """Messages keyed by a 4-byte integer with a text value, for ``publish``."""
    return df.select(int_key(F.col(key)).alias("key"), value.alias("value"), F.lit(topic).alias("topic"))


def archive_topic(records: DataFrame, table: str, format: str = "parquet", keep_copy: str | None = None) -> DataFrame:
    """Overwrite an archive table partitioned by the topic partition. With
    ``keep_copy`` the partition number is also kept as a data column of that name
    (a partition column moves to the end of the table and is read from folder names).
    Parquet by default: CSV turns empty text into null and trims spaces."""
    from quarry.sources.sinks import ensure_database

    if keep_copy:
        records = records.withColumn(keep_copy, F.col("partition"))
    spark = records.sparkSession
    if "." in table:
        ensure_database(spark, table.split(".", 1)[0])
    records.write.format(format).mode("overwrite").partitionBy("partition").saveAsTable(table)
    return spark.table(table)
