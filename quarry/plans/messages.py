"""Jobs over topic records (``order_messages``): bounded reads, archiving and
merging, parsing order messages with quarantine, publishing keyed messages and
routing by status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import field, split_fields, whole_integer
from quarry.operators.relational import merge_distinct
from quarry.operators.validation import check_records, validate_records
from quarry.session import scratch_path, unique_name
from quarry.sources.sinks import replace_table, save_table
from quarry.sources.tables import table_path
from quarry.sources.tables import input_table
from quarry.sources.topics import archive_topic, as_text, int_key, once_per_record, publish, read_topic


def order_topic(spark: SparkSession, root: str) -> DataFrame:
    """Records of topic 'orders', each (partition, offset) once, value as text."""
    return as_text(once_per_record(read_topic(spark, table_path(root, "order_messages"), "orders")))


def read_order_topic(spark: SparkSession, root: str) -> DataFrame:
    """Bounded read of the order topic: key bytes, value text, topic, partition,
    offset and broker time; a redelivered record appears once."""
    return order_topic(spark, root)


_ORDER_TOPIC_SQL = """
WITH t AS (
  SELECT DISTINCT ON (topic, partition, "offset") key, decode(value) AS value, topic, partition, "offset", timestamp
  FROM order_messages WHERE topic = 'orders')
"""

READ_ORDER_TOPIC_SQL = _ORDER_TOPIC_SQL + "SELECT * FROM t\n"


def topic_archive_merge(spark: SparkSession, root: str, archive: str | None = None, merged: str | None = None) -> DataFrame:
    """Archive the order topic into a table partitioned by topic partition, then merge
    a fresh read with the archive without whole-row duplicates into another table."""
    database = unique_name("quarry")
    archive = archive or f"{database}.order_topic_archive"
    merged = merged or f"{database}.order_topic_merged"
    archived = archive_topic(order_topic(spark, root), archive)
    fresh = order_topic(spark, root)
    return save_table(merge_distinct(fresh, archived), merged)


TOPIC_ARCHIVE_MERGE_SQL = READ_ORDER_TOPIC_SQL

# ---------------------------------------------------------------- parsing

# 'yyyy-MM-dd HH:mm:ss' with an optional fraction.
ORDER_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"


def order_message_checks(value: str = "value"):
    """Ordered checks and typed fields of an ``id,time,customer,status`` value."""
    parts = split_fields(value, ",")
    order_id = whole_integer(field(parts, 0), "bigint")
    time_text = field(parts, 1)
    order_time = F.when(time_text.rlike(ORDER_TIME_SHAPE), time_text.try_cast("timestamp"))
    customer_id = whole_integer(field(parts, 2), "bigint")
    checks = [
        ("missing_field", F.size(parts) >= 4),
        ("bad_id", order_id.isNotNull()),
        ("bad_time", order_time.isNotNull()),
        ("bad_customer", customer_id.isNotNull()),
    ]
    typed = {"order_id": order_id, "order_time": order_time, "customer_id": customer_id, "status": field(parts, 3)}
    return checks, typed


def parse_orders(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)`` order records with partition, offset and reason."""
    checks, typed = order_message_checks()
    return validate_records(records, checks, typed, keep=["partition", "offset"])


def parse_order_messages(spark: SparkSession, root: str, table: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Order records typed, or quarantined with the reason of their first failing
    check. Valid rows go to a typed table, invalid ones to a quarantine table; the
    result is both, one row per record."""
    database = unique_name("quarry")
    valid, bad = parse_orders(order_topic(spark, root))
    stored_valid = save_table(valid, table or f"{database}.orders_typed")
    stored_bad = save_table(bad, quarantine or f"{database}.orders_quarantine")
    return stored_valid.unionByName(stored_bad)


PARSE_ORDER_MESSAGES_SQL = _ORDER_TOPIC_SQL + r"""
, p AS (
  SELECT partition, "offset", f,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS oid,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
              THEN TRY_CAST(f[2] AS TIMESTAMP)::TIMESTAMPTZ END AS ot,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS cid
  FROM (SELECT partition, "offset", string_split(value, ',') AS f FROM t)),
e AS (
  SELECT *, CASE WHEN f IS NULL OR len(f) < 4 THEN 'missing_field' WHEN oid IS NULL THEN 'bad_id'
                 WHEN ot IS NULL THEN 'bad_time' WHEN cid IS NULL THEN 'bad_customer' END AS error FROM p)
SELECT partition, "offset",
       CASE WHEN error IS NULL THEN oid END AS order_id, CASE WHEN error IS NULL THEN ot END AS order_time,
       CASE WHEN error IS NULL THEN cid END AS customer_id, CASE WHEN error IS NULL THEN f[4] END AS status, error
FROM e
"""

# ---------------------------------------------------------------- publishing


def order_message_value(orders: DataFrame) -> Column:
    """``order_id,yyyy-MM-dd HH:mm:ss,customer,status``; a null field is empty text."""
    parts = [
        F.col("order_id").cast("string"),
        F.date_format("order_date", "yyyy-MM-dd HH:mm:ss"),
        F.col("order_customer_id").cast("string"),
        F.col("order_status"),
    ]
    return F.concat_ws(",", *[F.coalesce(p, F.lit("")) for p in parts])


def publish_orders_keyed(spark: SparkSession, root: str, sink: str | None = None, topic: str = "orders") -> DataFrame:
    """Publish every order record as a message keyed by the 4-byte order id with a
    comma-separated text value; returns the published messages read back."""
    sink = sink or scratch_path(spark, "order-messages")
    orders = input_table(spark, root, "order_records")
    messages = orders.select(int_key(F.col("order_id")).alias("key"), order_message_value(orders).alias("value"), F.lit(topic).alias("topic"))
    publish(messages, sink)
    back = spark.read.parquet(sink)
    return back.select("key", F.decode("value", "UTF-8").alias("value"), "topic")


PUBLISH_ORDERS_KEYED_SQL = """
SELECT unhex(lpad(to_hex(order_id & 4294967295), 8, '0')) AS key,
       concat_ws(',', coalesce(order_id::VARCHAR, ''), coalesce(strftime(order_date, '%Y-%m-%d %H:%M:%S'), ''),
                 coalesce(order_customer_id::VARCHAR, ''), coalesce(order_status, '')) AS value,
       'orders' AS topic
FROM order_records
"""

# Target topics of route_orders_by_status: (status to match, topic on match, topic otherwise).
ROUTE_RULE = ("COMPLETE", "closed_orders", "completed_orders")


def route_orders(records: DataFrame, rule: tuple[str, str, str] = ROUTE_RULE) -> DataFrame:
    """Add ``target_topic`` by the value's fourth ',' field (exact match)."""
    status, on_match, otherwise = rule
    fourth = field(split_fields("value", ","), 3)
    target = F.when(fourth == F.lit(status), F.lit(on_match)).otherwise(F.lit(otherwise))
    return records.withColumn("target_topic", target)


def route_orders_by_status(spark: SparkSession, root: str, sink: str | None = None, rule: tuple[str, str, str] = ROUTE_RULE) -> DataFrame:
    """Send each order record to one of two topics by its status field, key and value
    unchanged, through one sink."""
    sink = sink or scratch_path(spark, "routed-orders")
    routed = route_orders(order_topic(spark, root), rule).select("partition", "offset", "key", "value", "target_topic")
    publish(routed.withColumnRenamed("target_topic", "topic").select("key", "value", "topic", "partition", "offset"), sink)
    return routed


ROUTE_ORDERS_BY_STATUS_SQL = _ORDER_TOPIC_SQL + """
SELECT partition, "offset", key, value,
       CASE WHEN coalesce(string_split(value, ',')[4] = 'COMPLETE', false) THEN 'closed_orders' ELSE 'completed_orders' END AS target_topic
FROM t
"""

# ---------------------------------------------------------------- warehouse


def orders_warehouse_load(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Orders of the feed and of the message topic in one table, partitioned by day, each with its
    customer's state. Repeated rows and records appear once, and running the load again (with the
    same ``database``) replaces the rows.

    Topic records are parsed once, into ``checked_messages``: those with an ``error`` are the
    quarantine, with their partition and offset."""
    database = database or unique_name("quarry")
    checks, typed = order_message_checks()
    checked = check_records(order_topic(spark, root), checks, typed, keep=["partition", "offset"])
    checked = replace_table(checked.withColumn("rejected", F.col("error").isNotNull()), f"{database}.checked_messages", "rejected")
    columns = ["order_id", "order_time", "customer_id", "status", "amount"]
    feed = input_table(spark, root, "order_records").select("order_id", "order_date", "order_customer_id", "order_status", "amount").toDF(*columns)
    topic = checked.where(~F.col("rejected")).select(*columns[:4], F.lit(None).cast("int").alias("amount"))
    orders = feed.select(F.lit("feed").alias("source"), "*").union(topic.select(F.lit("topic").alias("source"), "*"))
    orders = orders.withColumn("status", F.nullif(F.upper(F.trim("status")), F.lit(""))).distinct()
    states = input_table(spark, root, "shop_customers").select("customer_id", F.col("state").alias("customer_state"))
    located = orders.join(states, "customer_id", "left").select("source", *columns, "customer_state")
    return replace_table(located.withColumn("day", F.to_date("order_time")), f"{database}.orders", "day").drop("day")


ORDERS_WAREHOUSE_LOAD_SQL = f"""
SELECT DISTINCT o.*, c.state AS customer_state FROM (
  SELECT 'feed' AS source, order_id, order_date AS order_time, order_customer_id AS customer_id, nullif(upper(trim(order_status, ' ')), '') AS status, amount
  FROM order_records
  UNION ALL SELECT 'topic', order_id, order_time, customer_id, nullif(upper(trim(status, ' ')), ''), NULL FROM ({PARSE_ORDER_MESSAGES_SQL}) WHERE error IS NULL) o
LEFT JOIN shop_customers c USING (customer_id)
"""
