"""Feeds that arrive in numbered deliveries, streamed one delivery after the other.

Each delivery lands in the folders that a stream watches and is processed to the end before
the next one lands. A ledger beside the stream's output keeps, for every delivery, the latest
event time of each feed and how many rows were too late to count. Its entry is written once
the delivery has landed, so a run that was stopped anywhere goes on where it was."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.streaming.sinks import run
from quarry.streaming.sources import stream_parquet

DELIVERY = "delivery_no"
LEDGER_SCHEMA = f"{DELIVERY} long, feed string, latest timestamp, dropped_rows long"


class Feed(NamedTuple):
    """Rows with a delivery number, their event time, and when a row is too late for a
    watermark (by default, when its own time is not after it)."""

    rows: DataFrame
    time: str
    late: Callable[[Column], Column] | None = None

    def is_late(self, watermark: Column) -> Column:
        return self.late(watermark) if self.late else F.col(self.time) <= watermark


def landing(folder: str, feed: str) -> str:
    return f"{folder}/{feed}"


def delivered_stream(spark: SparkSession, feed: Feed, folder: str, name: str) -> DataFrame:
    """The landed deliveries of a feed as a stream."""
    return stream_parquet(spark, landing(folder, name), schema=feed.rows.schema)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """One row per delivery and feed: ``latest`` event time and ``dropped_rows``."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException:
        return spark.range(0).select(F.lit(None).cast(f"struct<{LEDGER_SCHEMA}>").alias("entry")).select("entry.*")


def watermark(ledger: DataFrame, feeds: list[str], delivery: int, delay: str) -> Column:
    """The watermark during a delivery: the latest time of all earlier ones, of the feed that
    is furthest behind, less ``delay``, in whole milliseconds and never before 1970."""
    latest = ledger.where(F.col(DELIVERY) < delivery).agg(*(F.max(F.when(F.col("feed") == name, F.col("latest"))).alias(name) for name in feeds))
    start = F.lit("1970-01-01 00:00:00").cast("timestamp")
    behind = reduce(lambda a, b: F.when(a.isNull() | b.isNull(), None).otherwise(F.least(a, b)), [F.col(name) for name in feeds])
    return latest.select(F.greatest(start, F.date_trunc("millisecond", behind - F.expr(f"INTERVAL {delay}")))).scalar()


def _land(spark: SparkSession, feeds: Mapping[str, Feed], folder: str, delivery: int) -> None:
    """Write the rows of one delivery where the streams find them, all feeds at the same time."""

    def write(name: str) -> None:
        feeds[name].rows.where(F.col(DELIVERY) == delivery).write.mode("overwrite").parquet(f"{landing(folder, name)}/part={delivery}")

    with ThreadPoolExecutor(len(feeds)) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(write), name) for name in feeds]:
            done.result()


def process_deliveries(
    feeds: Mapping[str, Feed], folder: str, ledger: str, delay: str, start: Callable[[], StreamingQuery], until: int | None = None
) -> None:
    """Land the deliveries of all feeds in order and run ``start``, a query over
    ``delivered_stream`` that ends when nothing is left, after each.

    Rows of all feeds with the same number arrive together. Calling this again with the same
    folders goes on after the last delivery; ``until`` stops after that number."""
    spark = next(iter(feeds.values())).rows.sparkSession
    numbers = reduce(DataFrame.union, [feed.rows.select(DELIVERY) for feed in feeds.values()])
    found = numbers.agg(F.sort_array(F.collect_set(DELIVERY))).first()[0]
    last = read_ledger(spark, ledger).agg(F.max(DELIVERY)).first()[0]
    for delivery in found:
        if until is not None and delivery > until:
            break
        if last is not None and delivery < last:
            continue
        if delivery != last:
            _land(spark, feeds, folder, delivery)
            limit = watermark(read_ledger(spark, ledger), list(feeds), delivery, delay)
            entries = []
            for name, feed in feeds.items():
                arrived = spark.read.schema(feed.rows.schema).parquet(f"{landing(folder, name)}/part={delivery}")
                entries.append(
                    arrived.agg(
                        F.lit(delivery).cast("long").alias(DELIVERY), F.lit(name).alias("feed"),
                        F.max(feed.time).alias("latest"), F.count_if(feed.is_late(limit)).alias("dropped_rows"),
                    )
                )
            reduce(DataFrame.union, entries).coalesce(1).write.mode("overwrite").parquet(f"{ledger}/part={delivery}")
        run(start())
