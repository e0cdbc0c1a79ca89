"""Stream joins: stream-static enrichment and stream-stream joins with watermarks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_join


# By default each partition of a stream-stream join's state is four stores, and each of them writes
# files in every micro-batch. RocksDB keeps the four in one store, saves only its changes, and holds
# on disk what does not fit in memory. Disk space is taken as it is needed: reserved in advance, it
# would be some megabytes for each of many small stores.
ONE_STORE_PER_PARTITION = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def join_state_settings(spark: SparkSession) -> dict[str, str]:
    """Settings for starting a stream-stream join whose state is saved often.

    A micro-batch saves every partition of the state, however few rows it has, and a stream cannot
    merge small partitions as a batch job does. So there are two for each core that the session has,
    or ``spark.sql.shuffle.partitions`` if that is less. The number holds for the life of a checkpoint."""
    context = getattr(spark, "sparkContext", None)  # missing in Spark Connect
    if context is None:
        return ONE_STORE_PER_PARTITION
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * context.defaultParallelism)
    return ONE_STORE_PER_PARTITION | {"spark.sql.shuffle.partitions": str(partitions)}


def stream_enrich(stream: DataFrame, dim: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join a stream to a static table on ``on`` (one key column kept). Stateless:
    each micro-batch joins against the table; a small table is broadcast, so
    the stream is never shuffled for it."""
    return broadcast_join(stream, dim, on, how)


def stream_inner_join(
    left: DataFrame,
    right: DataFrame,
    condition: Column,
    left_ts: str,
    right_ts: str,
    delay: str = "30 minutes",
) -> DataFrame:
    """Inner stream-stream join with watermarks on both sides. Without a time bound
    in ``condition`` both sides' state grows for the life of the query; the
    watermarks then only drop late rows."""
    return left.withWatermark(left_ts, delay).join(right.withWatermark(right_ts, delay), condition, "inner")


def interval_condition(left_key: str, right_key: str, left_ts: str, right_ts: str, within: str) -> Column:
    """Same key and ``left_ts <= right_ts <= left_ts + within`` (both ends included).
    Column names must be unique across the two sides. Written as SQL so that the
    planner recognises the time bound and evicts join state by watermark."""
    return F.expr(
        f"{left_key} = {right_key} AND {right_ts} >= {left_ts} AND {right_ts} <= {left_ts} + INTERVAL {within}"
    )


def stream_interval_join(
    left: DataFrame,
    right: DataFrame,
    condition: Column,
    left_ts: str,
    right_ts: str,
    delay: str = "30 minutes",
    how: str = "left_outer",
) -> DataFrame:
    """Stream-stream join whose condition bounds the time difference, so state is
    evicted once the watermark passes. For an outer join the null row of an
    unmatched left row is emitted when the watermark passes its time bound."""
    return left.withWatermark(left_ts, delay).join(right.withWatermark(right_ts, delay), condition, how)


def start_batch_enrichment(
    stream: DataFrame,
    dim: DataFrame,
    on: str,
    folder: str,
    checkpoint: str,
    how: str = "inner",
    columns: list[str] | None = None,
    trigger: str | None = "once",
):
    """Join each micro-batch of ``stream`` to the static ``dim`` as a batch job and
    write it under ``<folder>/batch_id=<id>`` (a whole-folder overwrite, so a retried
    batch replaces its own output).

    Inside ``foreachBatch`` the join runs with adaptive execution: the static side is
    broadcast when the run-time sizes allow it, and otherwise a key holding a large
    share of a batch is split over several tasks, which a join inside the streaming
    plan cannot do. Read the folder as a batch: a retried batch rewrites its folder
    under new file names, so a file stream over it could see those rows twice."""
    from quarry.streaming.sinks import BATCH, _trigger

    def write(batch: DataFrame, batch_id: int) -> None:
        joined = batch.join(dim, on, how)
        if columns:
            joined = joined.select(*columns)
        joined.write.mode("overwrite").parquet(f"{folder}/{BATCH}={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, trigger).start()
