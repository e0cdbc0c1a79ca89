"""Retail invoice reports over ``invoice_lines``: summaries, per-invoice totals,
weekly running and trailing values, monthly revenue, distinct and returning customers, traced
returns and demand forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.temporal import month_start, week_start
from quarry.operators.aggregates import invoice_totals, line_value, sales_summary
from quarry.operators.windows import count_lower, running_total, trailing_total
from quarry.sources.tables import input_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return input_table(spark, root, "invoice_lines")


def is_purchase() -> Column:
    """Bought items; credit notes have a number that starts with C."""
    return (F.col("quantity") > 0) & ~F.col("invoice_no").startswith("C")


def invoice_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row over all invoice lines: rows, total quantity, mean unit price and the
    exact number of distinct invoice numbers."""
    return sales_summary(_lines(spark, root), "invoice_no", "quantity", "unit_price")


INVOICE_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS line_count,
       sum(quantity)::BIGINT AS total_quantity,
       avg(unit_price)::DOUBLE AS avg_unit_price,
       count(DISTINCT invoice_no)::BIGINT AS distinct_invoices
FROM invoice_lines
"""


def invoice_totals_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Total quantity and exact value of each invoice within its country."""
    out = invoice_totals(_lines(spark, root), ["country", "invoice_no"], "quantity", "unit_price")
    return out.select("country", "invoice_no", "total_quantity", "invoice_value")


INVOICE_TOTALS_BY_COUNTRY_SQL = """
SELECT country, invoice_no,
       sum(quantity)::BIGINT AS total_quantity,
       sum(quantity::DECIMAL(18,0) * round(unit_price::DECIMAL(38,10), 2))::DECIMAL(18,2) AS invoice_value
FROM invoice_lines
GROUP BY country, invoice_no
"""


def weekly_values(lines: DataFrame) -> DataFrame:
    """Exact invoice value per country and week (Monday, UTC). The aggregate runs
    before any window, so the windows below see one row per country and week."""
    return lines.groupBy("country", week_start("invoice_date").alias("week_start")).agg(
        F.sum(line_value("quantity", "unit_price")).cast("decimal(18,2)").alias("week_value")
    )


def weekly_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Weekly invoice value per country with its running total over the weeks."""
    weekly = weekly_values(_lines(spark, root))
    out = running_total(weekly, "country", "week_start", "week_value", name="running_value")
    return out.select("country", "week_start", "week_value", F.col("running_value").cast("decimal(18,2)").alias("running_value"))


_WEEKLY_SQL = """
WITH weekly AS (
  SELECT country,
         date_trunc('week', (invoice_date AT TIME ZONE 'UTC'))::DATE AS week_start,
         sum(quantity::DECIMAL(18,0) * round(unit_price::DECIMAL(38,10), 2))::DECIMAL(18,2) AS week_value
  FROM invoice_lines GROUP BY 1, 2)
"""

WEEKLY_RUNNING_TOTAL_SQL = _WEEKLY_SQL + """
SELECT country, week_start, week_value,
       sum(week_value) OVER (PARTITION BY country ORDER BY week_start
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(18,2) AS running_value
FROM weekly
"""


def weekly_trailing_total(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Weekly invoice value per country with the sum over this and the ``n`` previous
    weeks that have data."""
    weekly = weekly_values(_lines(spark, root))
    out = trailing_total(weekly, "country", "week_start", "week_value", n=n, name="trailing_value")
    return out.select("country", "week_start", "week_value", F.col("trailing_value").cast("decimal(18,2)").alias("trailing_value"))


WEEKLY_TRAILING_TOTAL_SQL = _WEEKLY_SQL + """
SELECT country, week_start, week_value,
       sum(week_value) OVER (PARTITION BY country ORDER BY week_start
                             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::DECIMAL(18,2) AS trailing_value
FROM weekly
"""


def country_month_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue, distinct invoices, distinct customers and returned lines per
    country.

    Lines are summed per invoice and customer first, so the distinct counts see one row
    for each of those instead of every line."""
    invoices = _lines(spark, root).groupBy("country", month_start("invoice_date").alias("month"), "invoice_no", "customer_id").agg(
        F.sum(line_value("quantity", "unit_price")).alias("value"),
        F.count_if(F.col("quantity") < 0).alias("returned"),
    )
    return invoices.groupBy("country", "month").agg(
        F.sum("value").cast("decimal(18,2)").alias("revenue"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("returned").alias("returned_lines"),
    )


COUNTRY_MONTH_REVENUE_SQL = """
SELECT country,
       date_trunc('month', (invoice_date AT TIME ZONE 'UTC'))::DATE AS month,
       sum(quantity::DECIMAL(18,0) * round(unit_price::DECIMAL(38,10), 2))::DECIMAL(18,2) AS revenue,
       count(DISTINCT invoice_no)::BIGINT AS invoices,
       count(DISTINCT customer_id)::BIGINT AS customers,
       count(*) FILTER (WHERE quantity < 0)::BIGINT AS returned_lines
FROM invoice_lines GROUP BY 1, 2
"""


def approx_distinct_customers_by_country(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per country (HyperLogLog++ sketch, merged across
    tasks: memory per group is fixed by ``rsd``, not by the number of customers)."""
    lines = _lines(spark, root)
    return lines.groupBy("country").agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every customer with a purchase, scored from 1 (lowest fifth) to 5 by how recently, how
    often and for how much they bought. Customers with equal values get equal scores."""
    credit = F.col("invoice_no").startswith("C")
    customers = (
        _lines(spark, root).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
            F.max(F.when(~credit, F.col("invoice_date"))).alias("last_purchase"),
            F.count_distinct(F.when(~credit, F.col("invoice_no"))).alias("invoices"),
            F.sum(line_value("quantity", "unit_price")).cast("decimal(18,2)").alias("net_value"),
        ).where("invoices > 0")
    )
    scored = customers
    for value, score in (("last_purchase", "recency_score"), ("invoices", "frequency_score"), ("net_value", "value_score")):
        ranked = count_lower(customers.select(value), value, "lower").select(F.col(value).alias("ranked"), F.expr("cast(1 + 5 * lower div rows AS int)").alias(score))
        scored = scored.join(ranked, F.col(value) == F.col("ranked")).drop("ranked")
    return scored


CUSTOMER_RFM_SCORES_SQL = """
WITH c AS (
  SELECT customer_id, max(invoice_date) FILTER (NOT starts_with(invoice_no, 'C')) AS last_purchase,
         count(DISTINCT invoice_no) FILTER (NOT starts_with(invoice_no, 'C'))::BIGINT AS invoices,
         sum(quantity * unit_price::DECIMAL(18,2))::DECIMAL(18,2) AS net_value
  FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY net_value) - 1) // count(*) OVER ())::INT AS value_score
FROM c WHERE invoices > 0
"""

PAIR_SHARE = 1000  # a pair counts when one invoice in this many has both products


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that at least one invoice in a thousand contains together, with how
    strongly each implies the other.

    A pair can't be more frequent than its products, so rare products go before any pair is
    formed: what is left has few products, however long an invoice is. The pairs of an invoice come
    from a join, which Spark can split where one invoice is very long."""
    sold = _lines(spark, root).where("quantity > 0").select("invoice_no", "stock_code").distinct()
    total = sold.agg(F.count_distinct("invoice_no")).scalar()
    common = sold.groupBy("stock_code").agg(F.count(F.lit(1)).alias("sold_in")).where(F.col("sold_in") * PAIR_SHARE >= total)
    kept = sold.join(common.select("stock_code"), "stock_code", "left_semi")
    first, second = kept.select("invoice_no", F.col("stock_code").alias("product_a")), kept.select("invoice_no", F.col("stock_code").alias("product_b"))
    pairs = first.join(second, "invoice_no").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("invoices"))
    pairs = pairs.where(F.col("invoices") * PAIR_SHARE >= total)
    for product, count in (("product_a", "in_a"), ("product_b", "in_b")):
        pairs = pairs.join(common.select(F.col("stock_code").alias(product), F.col("sold_in").alias(count)), product)
    return pairs.select(
        "product_a", "product_b", "invoices", (F.col("invoices") / F.col("in_a")).alias("confidence_a"), (F.col("invoices") / F.col("in_b")).alias("confidence_b"),
        (F.col("invoices") * total / (F.col("in_a") * F.col("in_b"))).alias("lift"),
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH s AS (SELECT DISTINCT invoice_no, stock_code FROM invoice_lines WHERE quantity > 0),
t AS (SELECT count(DISTINCT invoice_no) AS n FROM s),
c AS (SELECT stock_code, count(*) AS k FROM s GROUP BY 1),
p AS (
  SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*)::BIGINT AS invoices
  FROM s a JOIN s b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code GROUP BY 1, 2)
SELECT product_a, product_b, invoices, invoices / a.k AS confidence_a, invoices / b.k AS confidence_b, invoices * n / (a.k * b.k) AS lift
FROM p, t JOIN c a ON a.stock_code = product_a JOIN c b ON b.stock_code = product_b WHERE invoices * 1000 >= n
"""


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the customers who first bought in ``cohort_month`` bought in each month since.

    A customer's months are gathered once: a short list, however much they bought."""
    bought = _lines(spark, root).where(is_purchase() & F.col("customer_id").isNotNull())
    months = bought.groupBy("customer_id").agg(F.collect_set(month_start("invoice_date")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    active = active.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    first = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("month"))
    return active.select(
        "cohort_month", "month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), first.alias("cohort_customers"), "active_customers"
    ).withColumn("retention", F.col("active_customers") / F.col("cohort_customers"))


CUSTOMER_RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT customer_id, date_trunc('month', invoice_date)::DATE AS month FROM invoice_lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND NOT starts_with(invoice_no, 'C')),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY 1),
n AS (SELECT cohort_month, count(*)::BIGINT AS cohort_customers FROM c GROUP BY 1)
SELECT cohort_month, month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_customers,
       count(*)::BIGINT AS active_customers, count(*) / cohort_customers AS retention
FROM m JOIN c USING (customer_id) JOIN n USING (cohort_month) GROUP BY cohort_month, month, cohort_customers
"""


def returned_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Every returned item with the customer's latest purchase of that product up to then; null
    where there is none or the customer is unknown.

    Purchases are looked up within the day first. Only the last purchase of each day is carried to
    later days, so a customer and product with very many rows are spread over their days."""
    lines = _lines(spark, root).withColumn("day", F.to_date("invoice_date"))
    returns = lines.where("quantity < 0 AND startswith(invoice_no, 'C')").distinct()
    item, purchase = ["customer_id", "stock_code"], F.struct(F.col("invoice_date").alias("date"), F.col("invoice_no").alias("no"))
    bought = lines.where(is_purchase() & F.col("customer_id").isNotNull())
    bought = bought.groupBy(*item, "day", "invoice_date").agg(F.max("invoice_no").alias("invoice_no"))
    given_back = returns.where("customer_id IS NOT NULL").select(*item, "day", "invoice_date", "invoice_no", "quantity")
    events = given_back.withColumn("purchase", F.lit(None)).unionByName(bought.withColumn("purchase", purchase), allowMissingColumns=True)

    until_now = Window.partitionBy(*item, "day").orderBy("invoice_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = events.withColumn("purchase", F.max("purchase").over(until_now)).where("quantity IS NOT NULL")
    days = events.groupBy(*item, "day").agg(F.max("purchase").alias("last"), F.count("quantity").alias("returns"))
    before = F.max("last").over(Window.partitionBy(*item).orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    earlier = days.withColumn("earlier", before).where("returns > 0").select(*item, "day", "earlier")
    traced = same_day.join(earlier, [*item, "day"]).withColumn("purchase", F.coalesce("purchase", "earlier"))
    unknown = returns.where("customer_id IS NULL").withColumn("purchase", F.lit(None).cast(traced.schema["purchase"].dataType))
    columns = ["invoice_no", "stock_code", "customer_id", F.col("invoice_date").alias("return_date"), "quantity"]
    columns += [F.col("purchase.no").alias("purchase_invoice_no"), F.col("purchase.date").alias("purchase_date")]
    return traced.select(*columns).union(unknown.select(*columns))


RETURNED_PURCHASES_SQL = """
WITH r AS (SELECT DISTINCT * FROM invoice_lines WHERE starts_with(invoice_no, 'C') AND quantity < 0),
p AS (
  SELECT customer_id, stock_code, invoice_date, max(invoice_no) AS invoice_no FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND quantity > 0 AND customer_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT r.invoice_no, r.stock_code, r.customer_id, r.invoice_date AS return_date, r.quantity,
       p.invoice_no AS purchase_invoice_no, p.invoice_date AS purchase_date
FROM r ASOF LEFT JOIN p ON r.customer_id = p.customer_id AND r.stock_code = p.stock_code AND r.invoice_date >= p.invoice_date
"""


def product_demand_forecast(spark: SparkSession, root: str, start: str = "2024-10-07", weeks: int = 12) -> DataFrame:
    """Items of each product sold per week, and forecast from sales before ``start`` (a Monday),
    for the ``weeks`` weeks from then on.

    Demand is forecast on a log scale from the product's mean over a year. How far such means
    lead to the demand that follows is a line fitted over all products, with the last ``weeks``
    weeks before ``start`` as what followed."""
    sold = _lines(spark, root).where(is_purchase()).groupBy("stock_code", week_start("invoice_date").alias("week_start")).agg(F.sum("quantity").alias("demand"))
    first = F.to_date(F.lit(start))
    weeks_ago = F.datediff(first, "week_start") / 7

    def level(newest: int, count: int) -> Column:
        return F.sum(F.when(weeks_ago.between(newest, newest + count - 1), F.log1p("demand")).otherwise(0.0)) / count

    past = sold.where(F.col("week_start") < first).groupBy("stock_code").agg(
        level(1, 52).alias("year"), level(1 + weeks, 52).alias("year_before"), level(1, weeks).alias("followed"), F.max(weeks_ago).alias("oldest")
    )
    known = past.where(F.col("oldest") > weeks)
    slope, base = (known.agg(fit("followed", "year_before")).scalar() for fit in (F.regr_slope, F.regr_intercept))
    expected = F.greatest(F.coalesce(base + slope * F.col("year"), F.col("year")), F.lit(0.0))
    ahead = F.explode(F.sequence(first, F.date_add(first, 7 * (weeks - 1)), F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    rows = past.select("stock_code", ahead, F.expm1(expected).alias("forecast"))
    found = rows.join(sold.where(F.col("week_start") >= first), ["stock_code", "week_start"], "left")
    return found.select("stock_code", "week_start", F.coalesce("demand", F.lit(0)).alias("demand"), "forecast")
