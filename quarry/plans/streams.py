"""Streaming jobs. Each starts its query with an ``availableNow`` trigger against a
checkpoint below the shared work folder, waits until all available input is
processed, and returns the sink's contents: the stream's final result.

Jobs over arriving files take the folder they watch; jobs over the raw tables
stream the table's Parquet file. Passing the same ``sink`` and ``checkpoint`` again
resumes where the previous run stopped.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import field, is_one_json_object, split_fields
from quarry.functions.temporal import loose_datetime
from quarry.plans.ads import ATTRIBUTION_WINDOW
from quarry.plans.ingest import quote_checks
from quarry.plans.orders import ORDER_SCHEMA
from quarry.session import scratch_path, unique_name
from quarry.sources.sinks import TIMESTAMP_FORMAT
from quarry.streaming.aggregates import running_count, window_count, window_total, windowed, word_counts
from quarry.streaming.joins import (
    interval_condition,
    start_batch_enrichment,
    stream_enrich,
    stream_inner_join,
    stream_interval_join,
)
from quarry.streaming.sinks import (
    append_to_table,
    batch_ids,
    latest_result,
    latest_rows,
    run,
    run_counted,
    start,
    start_batches,
    start_complete,
)
from quarry.streaming.sources import stream_json, stream_lines, stream_parquet, stream_table, stream_topic, table_pattern
from quarry.streaming.messaging import record_outcomes

# Clicks reach the stream up to two hours late.
CLICK_DELAY = "2 hours"
# Impression id of the end-of-stream marker rows that close the click streams.
END_OF_STREAM = "__end_of_stream__"


def _where(spark: SparkSession, name: str, sink: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return sink or f"{base}/out", checkpoint or f"{base}/checkpoint"


# ---------------------------------------------------------------- topics


def topic_stream(spark: SparkSession, root: str, topic: str, redelivered_within: str | None = None) -> DataFrame:
    """Records of ``topic`` as a stream, each (partition, offset) once, value as text.

    No record is lost, however late it comes. By default a copy is recognised whenever it
    arrives, so the ids seen are kept for the life of the query. ``redelivered_within``
    bounds that state by arrival time: copies that arrive later than this after the first
    one pass as new records."""
    frame = stream_topic(spark, table_pattern(root, "order_messages"), topic)
    ids = ["topic", "partition", "offset"]
    if redelivered_within:
        once = frame.withColumn("arrived", F.current_timestamp()).withWatermark("arrived", redelivered_within).dropDuplicatesWithinWatermark(ids)
    else:
        once = frame.dropDuplicates(ids)
    return once.select("key", F.decode("value", "UTF-8").alias("value"), "topic", "partition", "offset", "timestamp")


def quote_dead_letters(spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Validate quote records as a stream. One query reads and deduplicates the topic
    once and appends every record to a file sink partitioned by outcome:
    ``outcome=dead_letter`` holds the JSON dead letters with their reason (the error
    folder), ``outcome=valid`` the typed quotes. Returns the dead letters."""
    sink, checkpoint = _where(spark, "quote-dead-letters", sink, checkpoint)
    checks, typed = quote_checks("value")
    outcomes = record_outcomes(topic_stream(spark, root, "quotes"), checks, typed)
    run(start(outcomes, checkpoint, "append", sink, "parquet", "once", partition_by=["outcome"]))
    letters = spark.read.parquet(sink).where(F.col("outcome") == "dead_letter")
    return letters.select("partition", "offset", "error", "dead_letter")


_TOPIC_SQL = """
WITH t AS (
  SELECT DISTINCT ON (topic, partition, "offset") key, decode(value) AS value, topic, partition, "offset", timestamp
  FROM order_messages WHERE topic = '{topic}')
"""

_DEAD_LETTERS_SQL = _TOPIC_SQL.format(topic="quotes") + r"""
, q AS (
  SELECT partition, "offset", timestamp, value, string_split(value, ',') AS f FROM t),
c AS (
  SELECT *, CASE WHEN regexp_full_match(f[2], '[A-Z][a-z]{2} [0-9]{1,2} [0-9]{4}')
                 THEN try_strptime(f[2], '%b %d %Y') END AS d,
            CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[3] AS DOUBLE) END AS p
  FROM q),
e AS (
  SELECT partition, "offset", timestamp, value,
         CASE WHEN d IS NULL THEN 'bad_date' WHEN p IS NULL THEN 'bad_price' END AS error FROM c)
"""

QUOTE_DEAD_LETTERS_SQL = _DEAD_LETTERS_SQL + """
SELECT partition, "offset", error,
       json_object('timestamp', strftime(timestamp, '%Y-%m-%d %H:%M:%S.%g'), 'data', value, 'error', error)::VARCHAR AS dead_letter
FROM e WHERE error IS NOT NULL
"""

DEAD_LETTERS_TO_TABLE_SQL = _DEAD_LETTERS_SQL + """
SELECT strftime(timestamp, '%Y-%m-%d %H:%M:%S.%g') AS timestamp, value AS data, error FROM e WHERE error IS NOT NULL
"""

DEAD_LETTER_SCHEMA = "timestamp string, data string, error string"


def parse_dead_letters(letters: DataFrame, text: str = "value") -> DataFrame:
    """Dead-letter JSON text parsed into ``timestamp, data, error``; text that is
    not a JSON object holding these three keys is dropped."""
    keys = F.json_object_keys(F.col(text))
    has_keys = is_one_json_object(text) & F.coalesce(
        F.array_contains(keys, "timestamp") & F.array_contains(keys, "data") & F.array_contains(keys, "error"), F.lit(False)
    )
    parsed = F.from_json(F.col(text), DEAD_LETTER_SCHEMA)
    return letters.where(has_keys).select(parsed.alias("r")).select("r.timestamp", "r.data", "r.error")


def dead_letters_to_table(spark: SparkSession, root: str, table: str | None = None, checkpoint: str | None = None, letters: str | None = None) -> DataFrame:
    """Stream dead-letter JSON records (from ``letters``, the sink folder of
    ``quote_dead_letters``, read through its commit log; produced first when not
    given) into a catalog table."""
    if letters is None:
        letters, _ = _where(spark, "quote-dead-letters", None, None)
        quote_dead_letters(spark, root, letters)
    table = table or f"{unique_name('quarry')}.dead_letters"
    database = table.split(".", 1)[0] if "." in table else None
    if database:
        from quarry.sources.sinks import ensure_database

        ensure_database(spark, database)
    _, checkpoint = _where(spark, "dead-letters-table", None, checkpoint)
    stream = stream_parquet(spark, letters).where(F.col("outcome") == "dead_letter").select(F.col("dead_letter").alias("value"))
    run(append_to_table(parse_dead_letters(stream), table, checkpoint))
    return spark.table(table)


def stream_topic_ingest(spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Copy the order topic into a Parquet folder, each record once; a restart on
    the same checkpoint resumes without loss or repeats."""
    sink, checkpoint = _where(spark, "order-topic-ingest", sink, checkpoint)
    run(start(topic_stream(spark, root, "orders"), checkpoint, "append", sink, "parquet", "once"))
    return spark.read.parquet(sink)


STREAM_TOPIC_INGEST_SQL = _TOPIC_SQL.format(topic="orders") + "SELECT * FROM t\n"


def stream_order_status_counts(spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Running count of order records per status field (the value's fourth field),
    rewritten whole on each trigger."""
    sink, checkpoint = _where(spark, "order-status-counts", sink, checkpoint)
    records = topic_stream(spark, root, "orders")
    status = field(split_fields("value", ","), 3)
    counts = records.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("message_count"))
    run(start_complete(counts, sink, checkpoint))
    return latest_result(spark, sink, counts.schema)


STREAM_ORDER_STATUS_COUNTS_SQL = _TOPIC_SQL.format(topic="orders") + """
SELECT string_split(value, ',')[4] AS status, count(*)::BIGINT AS message_count FROM t GROUP BY 1
"""

# ---------------------------------------------------------------- cards

_ENRICHED_SQL = """
WITH e AS (
  SELECT t.card_id, t.amount, t.postcode, t.pos_id, t.transaction_dt, m.member_id, m.card_issue_date, m.country, m.state
  FROM card_transactions t JOIN card_members m ON t.card_id = m.card_id)
"""


def _sliding_sql(table: str, ts: str, size_s: int, slide_s: int, by: str, aggs: str) -> str:
    """DuckDB form of epoch-aligned sliding windows: each row is placed in every
    window ``[start, start + size)`` that holds it."""
    sel_by = f", {by}" if by else ""
    return f"""
WITH r AS (SELECT *, epoch_us({ts}) AS _us FROM {table} WHERE {ts} IS NOT NULL),
w AS (
  SELECT r.*, (floor(_us / {slide_s * 1_000_000}) * {slide_s * 1_000_000} - k * {slide_s * 1_000_000})::BIGINT AS _s
  FROM r, range(0, {-(-size_s // slide_s)}) AS g(k))
SELECT make_timestamp(_s)::TIMESTAMPTZ AS window_start, make_timestamp(_s + {size_s * 1_000_000})::TIMESTAMPTZ AS window_end{sel_by}, {aggs}
FROM w WHERE _us < _s + {size_s * 1_000_000}
GROUP BY _s{sel_by}
"""


ENRICHED_COLUMNS = [
    "card_id", "amount", "postcode", "pos_id", "transaction_dt", "member_id", "card_issue_date", "country", "state",
]


def _members(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/card_members.parquet")


def enriched_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Card transactions as a stream joined to the static member table (inside the
    streaming plan; the member table is broadcast when proven small)."""
    tx = stream_table(spark, root, "card_transactions")
    return stream_enrich(tx, _members(spark, root), "card_id", "inner").select(*ENRICHED_COLUMNS)


def stream_card_enrichment(spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Streaming card transactions joined to card members and appended to a sink,
    one folder per micro-batch. Each batch is joined as a batch job, so adaptive
    execution picks the join and splits a card that makes many of the transactions."""
    sink, checkpoint = _where(spark, "card-enrichment", sink, checkpoint)
    tx = stream_table(spark, root, "card_transactions")
    run(start_batch_enrichment(tx, _members(spark, root), "card_id", sink, checkpoint, "inner", ENRICHED_COLUMNS))
    if not batch_ids(spark, sink):
        return spark.createDataFrame([], tx.join(_members(spark, root), "card_id").select(*ENRICHED_COLUMNS).schema)
    return spark.read.parquet(sink).select(*ENRICHED_COLUMNS)


def stream_card_spend_by_state(
    spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None, delay: str | None = None
) -> DataFrame:
    """Hourly spend and transactions per member state from the enriched stream,
    emitted as windows change. Without ``delay`` every late transaction still counts
    and window state is kept for the life of the query; with a ``delay`` (such as
    "2 hours") windows behind the watermark are finalised and leave the state store."""
    sink, checkpoint = _where(spark, "card-spend-by-state", sink, checkpoint)
    spend = windowed(
        enriched_transactions(spark, root),
        "transaction_dt",
        "1 hour",
        delay=delay,
        by=("state",),
        aggs=(F.count(F.lit(1)).alias("tx_count"), F.sum("amount").cast("bigint").alias("total_amount")),
    )
    run(start_batches(spend, sink, checkpoint, "update"))
    return latest_rows(spark, sink, ["window_start", "window_end", "state"], spend.schema)


STREAM_CARD_ENRICHMENT_SQL = _ENRICHED_SQL + "SELECT * FROM e\n"

STREAM_CARD_SPEND_BY_STATE_SQL = _ENRICHED_SQL + """
SELECT date_trunc('hour', transaction_dt) AS window_start, date_trunc('hour', transaction_dt) + INTERVAL 1 HOUR AS window_end,
       state, count(*)::BIGINT AS tx_count, sum(amount)::BIGINT AS total_amount
FROM e GROUP BY 1, 2, 3
"""


def stream_window_count(spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Card transactions per 10-second window sliding every 4 seconds."""
    sink, checkpoint = _where(spark, "card-window-count", sink, checkpoint)
    counts = window_count(stream_table(spark, root, "card_transactions"), "transaction_dt", "10 seconds", "4 seconds", name="tx_count")
    run(start_batches(counts, sink, checkpoint, "update"))
    return latest_rows(spark, sink, ["window_start", "window_end"], counts.schema)


def stream_window_total(spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Sum of card transaction amounts per 10-second window sliding every 4 seconds."""
    sink, checkpoint = _where(spark, "card-window-total", sink, checkpoint)
    tx = stream_table(spark, root, "card_transactions").withColumn("amount", F.col("amount").cast("bigint"))
    totals = window_total(tx, "transaction_dt", "amount", "10 seconds", "4 seconds", name="total_amount")
    run(start_batches(totals, sink, checkpoint, "update"))
    return latest_rows(spark, sink, ["window_start", "window_end"], totals.schema)


STREAM_WINDOW_COUNT_SQL = _sliding_sql("card_transactions", "transaction_dt", 10, 4, "", "count(*)::BIGINT AS tx_count")
STREAM_WINDOW_TOTAL_SQL = _sliding_sql("card_transactions", "transaction_dt", 10, 4, "", "sum(amount)::BIGINT AS total_amount")


def stream_window_word_count(spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Rows of each log level per 10-second window sliding every 4 seconds."""
    sink, checkpoint = _where(spark, "log-window-count", sink, checkpoint)
    logs = stream_table(spark, root, "server_logs").select("level", loose_datetime("datetime").alias("ts"))
    usable = logs.where(F.col("level").isNotNull() & F.col("ts").isNotNull())
    counts = window_count(usable, "ts", "10 seconds", "4 seconds", by=("level",), name="level_count")
    run(start_batches(counts, sink, checkpoint, "update"))
    return latest_rows(spark, sink, ["window_start", "window_end", "level"], counts.schema)


STREAM_WINDOW_WORD_COUNT_SQL = _sliding_sql(
    r"""(SELECT level, CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                       THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ END AS ts
        FROM server_logs WHERE level IS NOT NULL)""",
    "ts",
    10,
    4,
    "level",
    "count(*)::BIGINT AS level_count",
)

# ---------------------------------------------------------------- ads


def dropped_folder(sink: str) -> str:
    """Where a join's late rows are counted, beside its output."""
    return f"{sink.rstrip('/')}.dropped"


def _ad_streams(spark: SparkSession, root: str, closing: str | None) -> tuple[DataFrame, DataFrame]:
    imps = stream_table(spark, root, "ad_impressions").select("impression_id", "impression_time", "campaign_name")
    clicks = stream_table(spark, root, "ad_clicks").select("click_id", "click_time")
    if closing is not None:
        # end-of-stream marker rows far in the future move both watermarks past every
        # pending row, so the last outer rows and windows are emitted
        imps = imps.unionByName(stream_parquet(spark, f"{closing}/impressions", schema=_schema(imps)))
        clicks = clicks.unionByName(stream_parquet(spark, f"{closing}/clicks", schema=_schema(clicks)))
    return imps, clicks


def _schema(df: DataFrame):
    return df.schema


def stream_impression_click_join(
    spark: SparkSession,
    root: str,
    sink: str | None = None,
    checkpoint: str | None = None,
    delay: str = "30 minutes",
    within: str | None = None,
) -> DataFrame:
    """Impressions joined to clicks by id alone (30-minute watermarks); each pair of
    an impression row and a click row is one output row.

    Matching by id alone keeps both sides' rows in state for the life of the query
    (the watermarks only drop late rows). ``within`` adds a time bound (click within
    that long after the impression), which lets the watermark evict state. Late rows are
    counted in ``dropped_folder(sink)``."""
    sink, checkpoint = _where(spark, "impression-click-join", sink, checkpoint)
    imps, clicks = _ad_streams(spark, root, None)
    if within is None:
        cond = imps["impression_id"] == clicks["click_id"]
    else:
        cond = interval_condition("impression_id", "click_id", "impression_time", "click_time", within)
    pairs = stream_inner_join(imps, clicks, cond, "impression_time", "click_time", delay)
    out = pairs.select("impression_id", "impression_time", "campaign_name", "click_time")
    run_counted(spark, start(out, checkpoint, "append", sink, "parquet", "once"), dropped_folder(sink))
    return spark.read.parquet(sink)


STREAM_IMPRESSION_CLICK_JOIN_SQL = """
SELECT i.impression_id, i.impression_time, i.campaign_name, c.click_time
FROM ad_impressions i JOIN ad_clicks c ON i.impression_id = c.click_id
"""

# Result of stream_click_attribution once the streams are closed.
CLOSED_CLICK_ATTRIBUTION_SQL = """
SELECT i.impression_id, i.impression_time, i.campaign_name, c.click_time
FROM ad_impressions i LEFT JOIN ad_clicks c
  ON i.impression_id = c.click_id AND c.click_time BETWEEN i.impression_time AND i.impression_time + INTERVAL 15 MINUTE
"""


def stream_click_attribution(
    spark: SparkSession,
    root: str,
    sink: str | None = None,
    checkpoint: str | None = None,
    closing: str | None = None,
    within: str = ATTRIBUTION_WINDOW,
    delay: str = "30 minutes",
) -> DataFrame:
    """Clicks attributed to impressions of the same id within ``within``; unmatched
    impressions get a null click once the watermark passes their time bound.
    ``closing`` is a folder of end-of-stream marker rows (``impressions/`` and
    ``clicks/``) that flushes every pending row; markers never reach the output. Late rows
    are counted in ``dropped_folder(sink)``."""
    sink, checkpoint = _where(spark, "click-attribution", sink, checkpoint)
    imps, clicks = _ad_streams(spark, root, closing)
    cond = interval_condition("impression_id", "click_id", "impression_time", "click_time", within)
    joined = stream_interval_join(imps, clicks, cond, "impression_time", "click_time", delay, "left_outer")
    # The predicate names the event-time column so the optimizer keeps it above the
    # watermark; pushed below it, the markers could no longer advance the watermark.
    not_marker = (F.col("impression_id") != F.lit(END_OF_STREAM)) | F.col("impression_time").isNull()
    out = joined.where(not_marker).select(
        "impression_id", "impression_time", "campaign_name", "click_time"
    )
    run_counted(spark, start(out, checkpoint, "append", sink, "parquet", "once"), dropped_folder(sink))
    return spark.read.parquet(sink)


def stream_campaign_clicks(spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None, within: str = ATTRIBUTION_WINDOW, delay: str = CLICK_DELAY) -> DataFrame:
    """Hourly attributed clicks per campaign (windows on impression time). Rows up to
    ``delay`` behind the newest one are joined.

    Two chained queries: the interval join appends matched pairs to a folder, and a
    second stream over that folder counts pairs per window and campaign."""
    sink, checkpoint = _where(spark, "campaign-clicks", sink, checkpoint)
    imps, clicks = _ad_streams(spark, root, None)
    cond = interval_condition("impression_id", "click_id", "impression_time", "click_time", within)
    pairs = stream_interval_join(imps, clicks, cond, "impression_time", "click_time", delay, "inner")
    run(start(pairs.select("impression_time", "campaign_name"), f"{checkpoint}/pairs", "append", f"{sink}/pairs", "parquet", "once"))
    counts = windowed(
        stream_parquet(spark, f"{sink}/pairs"), "impression_time", "1 hour", by=("campaign_name",), aggs=(F.count(F.lit(1)).alias("clicks"),)
    )
    run(start_batches(counts, f"{sink}/windows", f"{checkpoint}/windows", "update"))
    return latest_rows(spark, f"{sink}/windows", ["window_start", "window_end", "campaign_name"], counts.schema)


STREAM_CAMPAIGN_CLICKS_SQL = """
SELECT date_trunc('hour', i.impression_time) AS window_start, date_trunc('hour', i.impression_time) + INTERVAL 1 HOUR AS window_end,
       i.campaign_name, count(*)::BIGINT AS clicks
FROM ad_impressions i JOIN ad_clicks c
  ON i.impression_id = c.click_id AND c.click_time BETWEEN i.impression_time AND i.impression_time + INTERVAL 15 MINUTE
GROUP BY 1, 2, 3
"""

# ---------------------------------------------------------------- files arriving in a folder


def relative_path(path_col: str, folder: str):
    """File path relative to the watched ``folder``."""
    return F.regexp_extract(F.col(path_col), re.escape(folder.rstrip("/")) + "/(.*)$", 1)


def stream_batch_word_count(spark: SparkSession, folder: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Word counts (case kept) of each micro-batch of newly arrived text files, one
    file per batch, counts starting afresh in every batch; each batch's counts are
    written under its batch id so a retried batch replaces its own output."""
    sink, checkpoint = _where(spark, "batch-word-count", sink, checkpoint)
    lines = stream_lines(spark, folder, max_files=1).select(relative_path("path", folder).alias("path"), "value")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        word_counts(batch, by=("path",)).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    query = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count_batch).trigger(availableNow=True).start()
    run(query)
    return spark.read.parquet(sink).select("path", "word", "word_count")


def stream_word_count(spark: SparkSession, folder: str, sink: str | None = None, checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Cumulative case-sensitive word counts over arriving text files, complete
    result on each trigger; restarting on the same checkpoint does not recount."""
    sink, checkpoint = _where(spark, "word-count", sink, checkpoint)
    counts = word_counts(stream_lines(spark, folder, max_files=max_files))
    run(start_complete(counts, sink, checkpoint))
    return latest_result(spark, sink, counts.schema)


def stream_filter_order_files(spark: SparkSession, folder: str, sink: str | None = None, checkpoint: str | None = None, max_files: int = 17) -> DataFrame:
    """Order JSON files from a watched folder, COMPLETE orders appended to a JSON
    folder (at most ``max_files`` files per trigger)."""
    sink, checkpoint = _where(spark, "complete-order-files", sink, checkpoint)
    orders = stream_json(spark, folder, ORDER_SCHEMA, max_files)
    complete = orders.where(F.col("order_status") == "COMPLETE")
    run(start(complete, checkpoint, "append", sink, "json", "once", timestampFormat=TIMESTAMP_FORMAT))
    return spark.read.schema(ORDER_SCHEMA).option("timestampFormat", TIMESTAMP_FORMAT).json(sink)


def stream_running_order_count(spark: SparkSession, folder: str, sink: str | None = None, checkpoint: str | None = None, max_files: int = 2) -> DataFrame:
    """Running count of COMPLETE orders in a folder of arriving order files."""
    sink, checkpoint = _where(spark, "running-order-count", sink, checkpoint)
    orders = stream_json(spark, folder, ORDER_SCHEMA, max_files)
    count = running_count(orders, F.col("order_status") == "COMPLETE", "complete_orders")
    run(start_complete(count, sink, checkpoint))
    return latest_result(spark, sink, count.schema)


# ---------------------------------------------------------------- order amounts per window


def _order_amounts(
    spark: SparkSession,
    root: str,
    size: str,
    slide: str | None,
    delay: str | None,
    name: str,
    sink,
    checkpoint,
    arrivals: str | None = None,
) -> DataFrame:
    sink, checkpoint = _where(spark, name, sink, checkpoint)
    if arrivals is None:
        orders = stream_table(spark, root, "order_records")
    else:
        # order files in arrival order, one per micro-batch, so event time can fall
        # behind the watermark between batches
        orders = stream_parquet(spark, arrivals, max_files=1)
    amounts = windowed(
        orders.where(F.col("order_date").isNotNull()),
        "order_date",
        size,
        slide,
        delay,
        aggs=(F.count(F.lit(1)).alias("order_count"), F.sum("amount").cast("bigint").alias("total_amount")),
    )
    run(start_batches(amounts, sink, checkpoint, "update"))
    return latest_rows(spark, sink, ["window_start", "window_end"], amounts.schema)


def stream_tumbling_order_amount(spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Order count and amount per 15-minute event-time window; no watermark, so late
    orders always count (window state is kept for the life of the query)."""
    return _order_amounts(spark, root, "15 minutes", None, None, "tumbling-order-amount", sink, checkpoint)


STREAM_TUMBLING_ORDER_AMOUNT_SQL = _sliding_sql(
    "order_records", "order_date", 900, 900, "", "count(*)::BIGINT AS order_count, sum(amount)::BIGINT AS total_amount"
)


def stream_watermarked_order_amount(
    spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None, arrivals: str | None = None
) -> DataFrame:
    """Order count and amount per 15-minute window; orders more than 30 minutes
    behind the newest event time are dropped and old windows evicted. ``arrivals``
    is a folder of order files read one per trigger in arrival order (default: the
    ``order_records`` table as one batch)."""
    return _order_amounts(spark, root, "15 minutes", None, "30 minutes", "watermarked-order-amount", sink, checkpoint, arrivals)


def stream_sliding_order_amount(
    spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None, arrivals: str | None = None
) -> DataFrame:
    """Order count and amount per 15-minute window sliding every 5 minutes, with a
    30-minute watermark; ``arrivals`` as for the watermarked amounts."""
    return _order_amounts(spark, root, "15 minutes", "5 minutes", "30 minutes", "sliding-order-amount", sink, checkpoint, arrivals)


# Read from the table, all orders arrive in one micro-batch, so none is behind the
# watermark when it is aggregated: the windows then hold every dated order.
STREAM_WATERMARKED_ORDER_AMOUNT_SQL = STREAM_TUMBLING_ORDER_AMOUNT_SQL

STREAM_SLIDING_ORDER_AMOUNT_SQL = _sliding_sql(
    "order_records", "order_date", 900, 300, "", "count(*)::BIGINT AS order_count, sum(amount)::BIGINT AS total_amount"
)
