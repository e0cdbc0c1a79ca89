"""Streaming sinks with checkpoint recovery.

* append results go to a file sink, whose commit log makes a restart write no row
  twice;
* update-mode results go through ``foreachBatch`` into one folder per batch id,
  overwritten as a whole, so a retried batch replaces its own output; the current
  result is the latest row of each key;
* complete-mode results are rewritten whole on each trigger.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH = "batch_id"


def start(
    df: DataFrame,
    checkpoint: str,
    mode: str = "append",
    sink: str | None = None,
    format: str = "parquet",
    trigger: str | None = None,
    name: str | None = None,
    partition_by: Sequence[str] = (),
    **options: str,
) -> StreamingQuery:
    """Start ``df`` into a file sink at ``sink`` with output ``mode`` and a checkpoint.

    ``trigger`` is ``None`` for Spark's default, ``"once"`` to process what is
    available now and stop, or an interval such as ``"5 seconds"``. ``partition_by``
    writes one sub-folder per value of those columns."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).format(format).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    writer = _trigger(writer, trigger)
    return writer.start(sink) if sink is not None else writer.start()


def _trigger(writer, trigger: str | None):
    if trigger is None:
        return writer
    if trigger == "once":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def write_stream(df: DataFrame, sink: str, checkpoint: str, mode: str = "append", format: str = "parquet", trigger: str | None = "once", **options: str) -> StreamingQuery:
    """Write a stream to a file sink; with ``trigger="once"`` it processes all
    available input and stops. Returns the running or finished query."""
    return start(df, checkpoint, mode, sink, format, trigger, **options)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``trigger="once"`` and raise its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


DROPPED_SCHEMA = "batch_id long, dropped_rows long"


def run_counted(spark: SparkSession, query: StreamingQuery, folder: str) -> StreamingQuery:
    """``run``, and add to ``folder`` how many rows each micro-batch dropped as late, as Spark
    reports it for the last hundred batches of a run."""
    run(query)
    dropped = [(p.batchId, sum(op.numRowsDroppedByWatermark for op in p.stateOperators)) for p in query.recentProgress]
    spark.createDataFrame(dropped, DROPPED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return query


def start_batches(
    df: DataFrame, folder: str, checkpoint: str, mode: str = "update", trigger: str | None = "once", name: str | None = None,
    reduce: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Write each micro-batch into ``folder/batch_id=<id>`` (update or append mode), a
    whole-folder overwrite, so a retried batch replaces its own output. Read the
    folder as a batch (``latest_rows``, ``latest_result``), not as a file stream.
    ``reduce`` is applied to each batch on its own, without state between batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = reduce(batch) if reduce else batch
        batch.write.mode("overwrite").parquet(f"{folder}/{BATCH}={batch_id}")

    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def start_complete(df: DataFrame, folder: str, checkpoint: str, trigger: str | None = "once", name: str | None = None) -> StreamingQuery:
    """Complete mode: each trigger rewrites the whole result into a folder of its own
    batch id (the reader takes the newest)."""
    return start_batches(df, folder, checkpoint, "complete", trigger, name)


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All rows written by ``start_batches`` with their ``batch_id``."""
    return spark.read.parquet(folder)


def batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids present below ``folder``, from the file listing (no job); none when
    the stream has not written a batch yet."""
    try:
        files = read_batches(spark, folder).inputFiles()
    except AnalysisException:
        return []
    found = {re.search(rf"/{BATCH}=([0-9]+)/", f) for f in files}
    return sorted(int(m.group(1)) for m in found if m)


SNAPSHOT = "upto"


def _snapshot_folder(folder: str) -> str:
    return f"{folder.rstrip('/')}.snapshots"


def _snapshot_ids(spark: SparkSession, folder: str) -> list[int]:
    try:
        files = spark.read.parquet(_snapshot_folder(folder)).inputFiles()
    except AnalysisException:
        return []
    found = {re.search(rf"/{SNAPSHOT}=([0-9]+)/", f) for f in files}
    return sorted(int(m.group(1)) for m in found if m)


def latest_rows(spark: SparkSession, folder: str, keys: Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Current result of an update-mode stream: for each key, the row of the newest
    batch that emitted it (nulls in keys compare equal). Starts from the newest
    snapshot written by ``compact_batches`` and reads only the batches after it. With
    a single batch its rows are the result as they are; with none, an empty frame of
    ``schema``."""
    ids = batch_ids(spark, folder)
    snaps = _snapshot_ids(spark, folder)
    upto = snaps[-1] if snaps else -1
    newer = [i for i in ids if i > upto]
    if upto < 0 and not ids and schema is not None:
        return spark.createDataFrame([], schema)
    if upto < 0 and len(ids) == 1:
        return spark.read.parquet(f"{folder}/{BATCH}={ids[0]}")
    if upto >= 0 and not newer:
        return spark.read.parquet(f"{_snapshot_folder(folder)}/{SNAPSHOT}={upto}")
    parts = []
    if upto >= 0:
        parts.append(spark.read.parquet(f"{_snapshot_folder(folder)}/{SNAPSHOT}={upto}").withColumn(BATCH, F.lit(upto)))
    if newer:
        paths = [f"{folder}/{BATCH}={i}" for i in newer]
        parts.append(spark.read.option("basePath", folder).parquet(*paths).withColumn(BATCH, F.col(BATCH).cast("int")))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    cols = [c for c in rows.columns if c != BATCH and c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def compact_batches(spark: SparkSession, folder: str, keys: Sequence[str]) -> str | None:
    """Write the current result of an update-mode sink as a snapshot next to it
    (``<folder>.snapshots/upto=<last batch>``), so later reads skip the batches it
    covers. Batch folders are left in place; a snapshot that exists is not written again."""
    ids = batch_ids(spark, folder)
    if not ids:
        return None
    target = f"{_snapshot_folder(folder)}/{SNAPSHOT}={ids[-1]}"
    if ids[-1] in _snapshot_ids(spark, folder):
        return target
    current = latest_rows(spark, folder, keys)
    current.write.mode("overwrite").parquet(target)
    return target


def latest_result(spark: SparkSession, folder: str, schema: StructType | None = None) -> DataFrame:
    """Current result of a complete-mode stream: the newest batch's rows, read
    alone; with no batch yet, an empty frame of ``schema``."""
    ids = batch_ids(spark, folder)
    if not ids and schema is not None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{folder}/{BATCH}={ids[-1]}")


def append_to_table(df: DataFrame, table: str, checkpoint: str, trigger: str | None = "once") -> StreamingQuery:
    """Append a stream to a catalog table (created on first start)."""
    writer = _trigger(df.writeStream.outputMode("append").option("checkpointLocation", checkpoint), trigger)
    return writer.toTable(table)
