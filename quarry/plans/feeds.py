"""Jobs on feeds that arrive in numbered deliveries: bounded joins and windows, and how
late their rows are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.temporal import flatten_window
from quarry.plans.ads import ATTRIBUTION_WINDOW
from quarry.plans.orders import ORDER_SCHEMA
from quarry.session import scratch_path, settings
from quarry.sources.tables import input_table
from quarry.streaming.deliveries import DELIVERY, Feed, delivered_stream, process_deliveries, read_ledger
from quarry.streaming.joins import interval_condition, join_state_settings, stream_enrich, stream_inner_join
from quarry.streaming.sinks import compact_batches, latest_rows, start, start_batches

# Rows of the ad feeds count when they are up to this long behind the newest ones.
AD_DELAY = "30 minutes"
CARD_DELAY = "2 hours"


def _bounded_join(spark: SparkSession, root: str, base: str, until: int | None) -> tuple[str, str]:
    """Run the join of all deliveries up to ``until``: its sink and its ledger."""
    impressions = Feed(input_table(spark, root, "impression_deliveries"), "impression_time")
    clicks = Feed(input_table(spark, root, "click_deliveries"), "click_time")
    feeds, sink, ledger = {"impressions": impressions, "clicks": clicks}, f"{base}/out", f"{base}/late"

    def join():
        left = delivered_stream(spark, impressions, f"{base}/landing", "impressions").drop(DELIVERY)
        right = delivered_stream(spark, clicks, f"{base}/landing", "clicks").drop(DELIVERY)
        condition = interval_condition("impression_id", "click_id", "impression_time", "click_time", ATTRIBUTION_WINDOW)
        pairs = stream_inner_join(left, right, condition, "impression_time", "click_time", AD_DELAY)
        with settings(spark, join_state_settings(spark)):
            return start(pairs.select("impression_id", "impression_time", "campaign_name", "click_time"), f"{base}/checkpoint", "append", sink, trigger="once")

    process_deliveries(feeds, f"{base}/landing", ledger, AD_DELAY, join, until)
    return sink, ledger


def stream_impression_click_join_bounded(spark: SparkSession, root: str, base: str | None = None, until: int | None = None) -> DataFrame:
    """Impressions and clicks of the same id, the click at most 15 minutes later, from two
    streams that advance together. Rows that can no longer match leave the state; those more
    than 30 minutes behind are dropped and counted (``stream_join_late_rows``). Passing the same
    ``base`` folder goes on with the deliveries that are new."""
    sink, _ = _bounded_join(spark, root, base or scratch_path(spark, "bounded-join"), until)
    return spark.read.schema("impression_id string, impression_time timestamp, campaign_name string, click_time timestamp").parquet(sink)


def stream_join_late_rows(spark: SparkSession, root: str, base: str | None = None, until: int | None = None) -> DataFrame:
    """Rows of each delivery that the join of impressions and clicks dropped as late."""
    _, ledger = _bounded_join(spark, root, base or scratch_path(spark, "bounded-join"), until)
    return read_ledger(spark, ledger).groupBy(DELIVERY).agg(F.sum("dropped_rows").alias("dropped_rows"))


_AD_WATERMARKS_SQL = """
WITH d AS (
  SELECT delivery_no, impression_time AS t, true AS shown FROM impression_deliveries
  UNION ALL SELECT delivery_no, click_time, false FROM click_deliveries),
m AS (SELECT delivery_no, max(t) FILTER (shown) AS i, max(t) FILTER (NOT shown) AS c FROM d GROUP BY 1),
e AS (
  SELECT delivery_no, max(i) OVER earlier AS i, max(c) OVER earlier AS c FROM m
  WINDOW earlier AS (ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
w AS (
  SELECT delivery_no, CASE WHEN i IS NULL OR c IS NULL THEN TIMESTAMPTZ '1970-01-01 00:00:00+00'
    ELSE greatest(TIMESTAMPTZ '1970-01-01 00:00:00+00', date_trunc('millisecond', least(i, c) - INTERVAL 30 MINUTE)) END AS mark
  FROM e)
"""

STREAM_IMPRESSION_CLICK_JOIN_BOUNDED_SQL = _AD_WATERMARKS_SQL + """
SELECT i.impression_id, i.impression_time, i.campaign_name, c.click_time
FROM impression_deliveries i JOIN w wi ON wi.delivery_no = i.delivery_no AND i.impression_time > wi.mark
JOIN click_deliveries c ON c.click_id = i.impression_id AND c.click_time BETWEEN i.impression_time AND i.impression_time + INTERVAL 15 MINUTE
JOIN w wc ON wc.delivery_no = c.delivery_no AND c.click_time > wc.mark
"""

STREAM_JOIN_LATE_ROWS_SQL = _AD_WATERMARKS_SQL + """
SELECT d.delivery_no, count(*) FILTER (t <= mark)::BIGINT AS dropped_rows FROM d JOIN w ON w.delivery_no = d.delivery_no GROUP BY 1
"""


def stream_card_spend_by_state_bounded(spark: SparkSession, root: str, base: str | None = None, until: int | None = None) -> DataFrame:
    """Hourly card spend per member state, waiting two hours for late transactions; then a
    window is final and leaves the state. The watermark follows all transactions, also those of
    unknown cards, which are not counted themselves."""
    base = base or scratch_path(spark, "bounded-spend")
    window = F.window("transaction_dt", "1 hour")
    cards = Feed(input_table(spark, root, "card_deliveries"), "transaction_dt", late=lambda mark: window["end"] <= mark)
    members = input_table(spark, root, "card_members").select("card_id", "state")

    def totals() -> DataFrame:
        transactions = delivered_stream(spark, cards, f"{base}/landing", "cards").withWatermark("transaction_dt", CARD_DELAY)
        known = stream_enrich(transactions.select("card_id", "transaction_dt", "amount"), members, "card_id")
        sums = known.groupBy(window.alias("window"), "state").agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount").alias("total_amount"))
        return flatten_window(sums)

    process_deliveries({"cards": cards}, f"{base}/landing", f"{base}/late", CARD_DELAY, lambda: start_batches(totals(), f"{base}/out", f"{base}/checkpoint"), until)
    schema = "window_start timestamp, window_end timestamp, state string, tx_count bigint, total_amount bigint"
    found = latest_rows(spark, f"{base}/out", ["window_start", "window_end", "state"], spark.createDataFrame([], schema).schema)
    return found.select("window_start", "window_end", "state", "tx_count", "total_amount")


STREAM_CARD_SPEND_BY_STATE_BOUNDED_SQL = """
WITH m AS (SELECT delivery_no, max(transaction_dt) AS t FROM card_deliveries GROUP BY 1),
w AS (
  SELECT delivery_no, greatest(TIMESTAMPTZ '1970-01-01 00:00:00+00', coalesce(date_trunc('millisecond',
    max(t) OVER (ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 HOUR), TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS mark
  FROM m)
SELECT date_trunc('hour', transaction_dt) AS window_start, date_trunc('hour', transaction_dt) + INTERVAL 1 HOUR AS window_end, state,
       count(*)::BIGINT AS tx_count, sum(amount)::BIGINT AS total_amount
FROM card_deliveries c JOIN card_members USING (card_id) JOIN w ON w.delivery_no = c.delivery_no
WHERE date_trunc('hour', transaction_dt) + INTERVAL 1 HOUR > mark GROUP BY 1, 2, 3
"""

def newest_orders(rows: DataFrame) -> DataFrame:
    """One row per order: from its last delivery, and of several in there the one with the latest
    date, then the highest status, customer and amount (null is lower than any value)."""
    newest = F.max(F.struct(DELIVERY, "order_date", "order_status", "order_customer_id", "amount")).alias("row")
    return rows.groupBy("order_id").agg(newest).select("order_id", "row.order_date", "row.order_customer_id", "row.order_status", "row.amount", f"row.{DELIVERY}")


def stream_current_orders(spark: SparkSession, root: str, base: str | None = None, until: int | None = None) -> DataFrame:
    """The current version of every order, from a feed that delivers orders again and corrects
    them: the last delivery counts, however old its date.

    Each delivery adds its orders to the table, and reading takes the newest of each; so there is
    no streaming state that grows with the orders. At the end of a run the table is written as one
    snapshot, from which the next run goes on if it is given the same ``base`` folder."""
    base = base or scratch_path(spark, "current-orders")
    orders = Feed(input_table(spark, root, "order_deliveries"), "order_date", late=lambda mark: F.lit(False))
    table = f"{base}/table"

    def update():
        return start_batches(delivered_stream(spark, orders, f"{base}/landing", "orders"), table, f"{base}/checkpoint", "append", reduce=newest_orders)

    process_deliveries({"orders": orders}, f"{base}/landing", f"{base}/ledger", "0 seconds", update, until)
    compact_batches(spark, table, ["order_id"])
    found = latest_rows(spark, table, ["order_id"], spark.createDataFrame([], f"{ORDER_SCHEMA}, {DELIVERY} bigint").schema)
    return found.select("order_id", "order_date", "order_customer_id", "order_status", "amount", DELIVERY)


STREAM_CURRENT_ORDERS_SQL = """
SELECT order_id, order_date, order_customer_id, order_status, amount, delivery_no FROM order_deliveries
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery_no DESC, order_date DESC NULLS LAST,
  order_status DESC NULLS LAST, order_customer_id DESC NULLS LAST, amount DESC NULLS LAST) = 1
"""

FEEDS = {
    "orders": ("order_deliveries", "order_date"),
    "cards": ("card_deliveries", "transaction_dt"),
    "impressions": ("impression_deliveries", "impression_time"),
    "clicks": ("click_deliveries", "click_time"),
}


def feed_lateness_report(spark: SparkSession, root: str) -> DataFrame:
    """How far the rows of each feed and delivery are behind the newest row of all earlier
    deliveries: how many are, and by how many seconds at most.

    Each feed is read once: rows are counted per delivery and event time, and both the latest
    times and the lags come from these counts."""
    read = [
        input_table(spark, root, table).groupBy(F.lit(feed).alias("feed"), DELIVERY, F.col(time).alias("time")).agg(F.count(F.lit(1)).alias("n"))
        for feed, (table, time) in FEEDS.items()
    ]
    counted = reduce(DataFrame.union, read)
    # one row per feed and delivery, so the running maximum is over few rows
    earlier = Window.partitionBy("feed").orderBy(DELIVERY).rowsBetween(Window.unboundedPreceding, -1)
    latest = counted.groupBy("feed", DELIVERY).agg(F.max("time").alias("latest")).select("feed", DELIVERY, F.max("latest").over(earlier).alias("before"))
    lag = (F.unix_micros("before") - F.unix_micros("time")) / 1e6
    behind = counted.join(F.broadcast(latest), ["feed", DELIVERY]).withColumn("lag", F.greatest(F.coalesce(lag, F.lit(0.0)), F.lit(0.0)))
    return behind.groupBy("feed", DELIVERY).agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("lag") > 0, F.col("n")).otherwise(0)).alias("behind_rows"), F.max("lag").alias("longest_lag_seconds")
    )


FEED_LATENESS_REPORT_SQL = """
WITH r AS (""" + " UNION ALL ".join(f"SELECT '{feed}' AS feed, delivery_no, {time} AS t FROM {table}" for feed, (table, time) in FEEDS.items()) + """),
m AS (SELECT feed, delivery_no, max(t) AS latest FROM r GROUP BY 1, 2),
b AS (SELECT feed, delivery_no, max(latest) OVER (PARTITION BY feed ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM m),
l AS (SELECT r.feed, r.delivery_no, greatest(coalesce((epoch_us(before) - epoch_us(t)) / 1e6, 0), 0)::DOUBLE AS lag FROM r JOIN b ON r.feed = b.feed AND r.delivery_no = b.delivery_no)
SELECT feed, delivery_no, count(*)::BIGINT AS row_count, count(*) FILTER (lag > 0)::BIGINT AS behind_rows, max(lag) AS longest_lag_seconds FROM l GROUP BY 1, 2
"""
