"""Message pipelines on streams of topic records: validation with dead letters,
routing to topics by rule, filtered file-to-file copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.validation import with_errors


def dead_letter(ts: str = "timestamp", data: str = "value", error: str = "error") -> Column:
    """Compact JSON ``{"timestamp", "data", "error"}`` (keys in that order, nulls
    written), with the record's own time to the millisecond."""
    return F.to_json(
        F.struct(
            F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS").alias("timestamp"),
            F.col(data).alias("data"),
            F.col(error).alias("error"),
        ),
        {"ignoreNullFields": "false"},
    )


def stream_dead_letters(
    records: DataFrame,
    checks: Sequence[tuple[str, Column]],
    typed: dict[str, Column],
    keep: Sequence[str] = ("partition", "offset"),
) -> tuple[DataFrame, DataFrame]:
    """``(valid, dead_letters)`` of a record stream (or table). Valid rows carry
    ``keep`` and the typed fields; dead letters carry ``keep``, ``error`` and the
    JSON ``dead_letter``. The reason is the first failing check."""
    staged = records.select(*keep, "timestamp", "value", *[e.alias(n) for n, e in typed.items()])
    checked = with_errors(staged, checks)
    valid = checked.where(F.col("error").isNull()).select(*keep, *typed)
    dead = checked.where(F.col("error").isNotNull()).select(*keep, "error", dead_letter().alias("dead_letter"))
    return valid, dead


def record_outcomes(
    records: DataFrame,
    checks: Sequence[tuple[str, Column]],
    typed: dict[str, Column],
    keep: Sequence[str] = ("partition", "offset"),
    outcome: str = "outcome",
) -> DataFrame:
    """Every record once, with ``outcome`` 'valid' or 'dead_letter': valid rows carry
    the typed fields, dead letters ``error`` and the JSON ``dead_letter``. Written
    partitioned by ``outcome``, one query feeds both outputs through one file sink
    (exactly once, append only, safe to consume as a stream)."""
    staged = records.select(*keep, "timestamp", "value", *[e.alias(n) for n, e in typed.items()])
    checked = with_errors(staged, checks)
    ok = F.col("error").isNull()
    return checked.select(
        *keep,
        *[F.when(ok, F.col(n)).alias(n) for n in typed],
        F.col("error"),
        F.when(~ok, dead_letter()).alias("dead_letter"),
        F.when(ok, F.lit("valid")).otherwise(F.lit("dead_letter")).alias(outcome),
    )


def stream_route(records: DataFrame, match: Column, on_match: str, otherwise: str, out: str = "target_topic") -> DataFrame:
    """Add the target topic of each record by a rule; key and value unchanged."""
    return records.withColumn(out, F.when(F.coalesce(match, F.lit(False)), F.lit(on_match)).otherwise(F.lit(otherwise)))


def stream_filter_files(
    spark: SparkSession,
    src: str,
    dst: str,
    checkpoint: str,
    schema: str,
    predicate: Column,
    max_files: int = 17,
) -> StreamingQuery:
    """JSON files arriving in ``src``, filtered, appended as JSON files to ``dst``
    (exactly once through the file sink's commit log). Returns the started query."""
    from quarry.sources.sinks import TIMESTAMP_FORMAT
    from quarry.streaming.sinks import start
    from quarry.streaming.sources import stream_json

    rows = stream_json(spark, src, schema, max_files).where(predicate)
    return start(rows, checkpoint, "append", dst, "json", "once", timestampFormat=TIMESTAMP_FORMAT)
