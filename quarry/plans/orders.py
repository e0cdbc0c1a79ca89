"""Order record jobs over ``order_records`` (and ``shop_customers``): cleaning,
typed binding, counts, joins, histories and epoch conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.temporal import add_epochs
from quarry.operators.aggregates import collect_by_key, count_where
from quarry.operators.relational import clean_orders as clean_order_rows
from quarry.operators.relational import conform, take_rows
from quarry.sources.tables import input_table

# The order record type.
ORDER_SCHEMA = "order_id bigint, order_date timestamp, order_customer_id bigint, order_status string, amount int"


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return input_table(spark, root, "order_records")


def _customers(spark: SparkSession, root: str) -> DataFrame:
    return input_table(spark, root, "shop_customers")


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders with the date as the epoch seconds of its UTC day, one order per
    customer and day (the lowest order id wins), order id dropped, a generated row id
    added, sorted by day."""
    out = clean_order_rows(_orders(spark, root))
    return out.select("order_day_epoch", "order_customer_id", "order_status", "amount", "row_id")


def complete_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order records bound by name to the order type, status exactly COMPLETE."""
    typed = conform(_orders(spark, root), ORDER_SCHEMA)
    return typed.where(F.col("order_status") == "COMPLETE")


COMPLETE_ORDERS_SQL = """
SELECT order_id, order_date, order_customer_id, order_status, amount
FROM order_records WHERE order_status = 'COMPLETE'
"""

ORDER_STATUS_COUNTS_QUERY = """
SELECT order_status, count(*) AS order_count
FROM {view}
GROUP BY order_status
ORDER BY order_count DESC, order_status
"""


def order_status_counts(spark: SparkSession, root: str, view: str = "order_records") -> DataFrame:
    """Orders per status as stored, written as SQL over a named view of the input."""
    _orders(spark, root).createOrReplaceTempView(view)
    return spark.sql(ORDER_STATUS_COUNTS_QUERY.format(view=view))


ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, count(*)::BIGINT AS order_count FROM order_records GROUP BY order_status
"""


def orders_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """COMPLETE orders per customer (a null customer is one group)."""
    return count_where(_orders(spark, root), "order_customer_id", F.col("order_status") == "COMPLETE", "order_count")


ORDERS_PER_CUSTOMER_SQL = """
SELECT order_customer_id, count(*)::BIGINT AS order_count
FROM order_records WHERE order_status = 'COMPLETE' GROUP BY order_customer_id
"""


def orders_with_customers(spark: SparkSession, root: str) -> DataFrame:
    """Orders joined to the customers who placed them (unknown customers dropped).
    The customer side is broadcast when small; otherwise a sort-merge join
    whose skewed partitions (one customer may place many orders) AQE splits."""
    orders = _orders(spark, root).select("order_id", "order_date", "order_status", "amount", "order_customer_id")
    customers = _customers(spark, root).select("customer_id", "first_name", "last_name", "city", "state")
    joined = orders.join(customers, orders["order_customer_id"] == customers["customer_id"], "inner")
    return joined.select("order_id", "order_date", "order_status", "amount", "customer_id", "first_name", "last_name", "city", "state")


ORDERS_WITH_CUSTOMERS_SQL = """
SELECT o.order_id, o.order_date, o.order_status, o.amount, c.customer_id, c.first_name, c.last_name, c.city, c.state
FROM order_records o JOIN shop_customers c ON o.order_customer_id = c.customer_id
"""


def customer_order_full_join(spark: SparkSession, root: str) -> DataFrame:
    """All orders and all customers side by side; -1 is the order id of a customer
    without orders.

    Written as (orders LEFT JOIN customers) UNION ALL (customers with no order):
    the left join can broadcast the customers or have AQE split a hot customer's
    partition, which a shuffled full outer join cannot; the second part only needs the
    distinct customer ids of the orders."""
    orders = _orders(spark, root).select("order_id", "order_customer_id", "order_status")
    customers = _customers(spark, root).select("customer_id", "city")
    with_customer = orders.join(customers, orders["order_customer_id"] == customers["customer_id"], "left").select(
        F.coalesce(F.col("customer_id"), F.col("order_customer_id")).alias("customer_id"),
        F.col("order_id"),
        F.col("order_status"),
        F.col("city"),
    )
    ordered_ids = orders.select(F.col("order_customer_id").alias("_cid")).where(F.col("_cid").isNotNull()).distinct()
    lonely = customers.join(ordered_ids, customers["customer_id"] == ordered_ids["_cid"], "left_anti").select(
        "customer_id", F.lit(-1).cast("bigint").alias("order_id"), F.lit(None).cast("string").alias("order_status"), "city"
    )
    return with_customer.unionByName(lonely)


CUSTOMER_ORDER_FULL_JOIN_SQL = """
SELECT coalesce(c.customer_id, o.order_customer_id) AS customer_id,
       coalesce(o.order_id, -1)::BIGINT AS order_id, o.order_status, c.city
FROM order_records o FULL OUTER JOIN shop_customers c ON o.order_customer_id = c.customer_id
"""


def customer_order_history(spark: SparkSession, root: str) -> DataFrame:
    """Sorted order dates of each customer (repeats kept) and how many are dated."""
    orders = _orders(spark, root).where(F.col("order_customer_id").isNotNull())
    month = F.date_trunc("month", F.col("order_date"))
    return collect_by_key(orders, "order_customer_id", "order_date", "order_dates", "dated_orders", chunk=month)


CUSTOMER_ORDER_HISTORY_SQL = """
SELECT order_customer_id,
       coalesce(list_sort(list(order_date) FILTER (WHERE order_date IS NOT NULL)), []::TIMESTAMPTZ[]) AS order_dates,
       count(order_date)::BIGINT AS dated_orders
FROM order_records WHERE order_customer_id IS NOT NULL GROUP BY order_customer_id
"""


def order_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Each order with its time as whole epoch seconds and milliseconds."""
    orders = _orders(spark, root).select("order_id", "order_date")
    return add_epochs(orders, "order_date", "epoch_seconds", "epoch_millis")


ORDER_EPOCHS_SQL = """
SELECT order_id, order_date, floor(epoch_us(order_date) / 1000000)::BIGINT AS epoch_seconds, floor(epoch_us(order_date) / 1000)::BIGINT AS epoch_millis
FROM order_records
"""


def order_status_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each order id with its status followed by '_STATUS' (null status, null label)."""
    orders = _orders(spark, root)
    return orders.select("order_id", F.concat(F.col("order_status"), F.lit("_STATUS")).alias("status_label"))


ORDER_STATUS_LABELS_SQL = """
SELECT order_id, order_status || '_STATUS' AS status_label FROM order_records
"""


def has_large_held_orders(spark: SparkSession, root: str, status: str = "ON_HOLD", above: int = 5000) -> DataFrame:
    """One row telling whether any order with ``status`` has an amount above
    ``above``. Each task stops at its first match (a limit before the count), so the
    table is not counted."""
    orders = _orders(spark, root)
    hits = orders.where((F.col("order_status") == status) & (F.col("amount") > above)).limit(1)
    return hits.agg((F.count(F.lit(1)) > 0).alias("has_rows"))


HAS_LARGE_HELD_ORDERS_SQL = """
SELECT EXISTS (SELECT 1 FROM order_records WHERE order_status = 'ON_HOLD' AND amount > 5000) AS has_rows
"""


def take_order_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Any ``n`` order records, unchanged."""
    return take_rows(_orders(spark, root), n)
