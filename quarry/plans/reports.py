"""Further reports over the same inputs: top customers per country, rating activity
per year and per release year, credit notes, repeated order records, normalised
order statuses and a check of every input table's guarantees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.aggregates import line_value
from quarry.operators.relational import top_k_per_group
from quarry.sources.tables import input_table


def country_top_customers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` customers with the highest exact invoice value in each country (ties
    by customer id), ranked 1 to k; lines without a customer are left out.

    Lines are aggregated per (country, customer) first, and the ranking runs in two
    exact phases over hash buckets of the customers, so a country with a large share
    of all customers is ranked by many tasks."""
    lines = input_table(spark, root, "invoice_lines").where(F.col("customer_id").isNotNull())
    spend = lines.groupBy("country", "customer_id").agg(
        F.sum(line_value("quantity", "unit_price")).cast("decimal(18,2)").alias("revenue")
    )
    ranked = top_k_per_group(spend, ["country"], "revenue", k, ties=["customer_id"])
    return ranked.select("country", "rank", "customer_id", "revenue")


COUNTRY_TOP_CUSTOMERS_SQL = """
WITH s AS (
  SELECT country, customer_id,
         sum(quantity::DECIMAL(18,0) * round(unit_price::DECIMAL(38,10), 2))::DECIMAL(18,2) AS revenue
  FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY 1, 2)
SELECT country, rank, customer_id, revenue FROM (
  SELECT *, (row_number() OVER (PARTITION BY country ORDER BY revenue DESC, customer_id))::INTEGER AS rank FROM s)
WHERE rank <= 5
"""


def rating_activity_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Ratings, distinct raters, distinct movies and mean rating per UTC year."""
    ratings = input_table(spark, root, "movie_ratings")
    year = F.year(F.timestamp_seconds("rated_at")).alias("year")
    return ratings.groupBy(year).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"),
        F.avg("rating").alias("avg_rating"),
    )


RATING_ACTIVITY_BY_YEAR_SQL = """
SELECT year(to_timestamp(rated_at))::INTEGER AS year, count(*)::BIGINT AS ratings,
       count(DISTINCT user_id)::BIGINT AS users, count(DISTINCT movie_id)::BIGINT AS movies, avg(rating) AS avg_rating
FROM movie_ratings GROUP BY 1
"""


def repeated_order_records(spark: SparkSession, root: str) -> DataFrame:
    """Order records stored more than once with identical values in every column,
    with the number of copies (double loads of the feed)."""
    orders = input_table(spark, root, "order_records")
    counted = orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


REPEATED_ORDER_RECORDS_SQL = """
SELECT order_id, order_date, order_customer_id, order_status, amount, count(*)::BIGINT AS copies
FROM order_records GROUP BY ALL HAVING count(*) > 1
"""


def credit_note_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per country: credit notes (invoice numbers starting with 'C'), their lines,
    credited quantity and exact credited value."""
    lines = input_table(spark, root, "invoice_lines").where(F.col("invoice_no").startswith("C"))
    return lines.groupBy("country").agg(
        F.count_distinct("invoice_no").alias("credit_notes"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum(line_value("quantity", "unit_price")).cast("decimal(18,2)").alias("value"),
    )


CREDIT_NOTE_SUMMARY_SQL = """
SELECT country, count(DISTINCT invoice_no)::BIGINT AS credit_notes, count(*)::BIGINT AS lines,
       sum(quantity)::BIGINT AS quantity,
       sum(quantity::DECIMAL(18,0) * round(unit_price::DECIMAL(38,10), 2))::DECIMAL(18,2) AS value
FROM invoice_lines WHERE starts_with(invoice_no, 'C') GROUP BY country
"""


# Release year at the end of a title: "Name (1999)".
TITLE_YEAR_PATTERN = r"\(([0-9]{4})\)\s*$"


def ratings_by_release_year(spark: SparkSession, root: str) -> DataFrame:
    """Per release year (from a title ending in ``(yyyy)``; null when a title has
    none or the movie is unknown): movies rated, ratings and mean rating.

    Ratings are aggregated per movie first; the per-movie rows are then joined to the
    titles (one row per movie) and rolled up per year."""
    ratings = input_table(spark, root, "movie_ratings")
    movies = input_table(spark, root, "movies").select(
        "movie_id", F.regexp_extract("title", TITLE_YEAR_PATTERN, 1).alias("_y")
    )
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    joined = per_movie.join(movies, "movie_id", "left")
    year = F.when(F.col("_y") != "", F.col("_y").cast("int")).alias("release_year")
    return joined.groupBy(year).agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("n").cast("bigint").alias("ratings"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"),
    )


RATINGS_BY_RELEASE_YEAR_SQL = r"""
WITH m AS (
  SELECT movie_id, nullif(regexp_extract(title, '\(([0-9]{4})\)\s*$', 1), '')::INTEGER AS y FROM movies),
r AS (SELECT movie_id, count(*) AS n, sum(rating) AS s FROM movie_ratings GROUP BY movie_id)
SELECT m.y AS release_year, count(*)::BIGINT AS movies, sum(r.n)::BIGINT AS ratings, sum(r.s) / sum(r.n) AS avg_rating
FROM r LEFT JOIN m ON r.movie_id = m.movie_id GROUP BY 1
"""


def normalized_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Order records per status after trimming spaces and upper-casing (null stays
    null), with how many of them were stored in another spelling."""
    orders = input_table(spark, root, "order_records")
    canonical = F.upper(F.trim(F.col("order_status")))
    return orders.groupBy(canonical.alias("status")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") != canonical).alias("respelled"),
    )


NORMALIZED_STATUS_COUNTS_SQL = """
SELECT upper(trim(order_status)) AS status, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE order_status <> upper(trim(order_status)))::BIGINT AS respelled
FROM order_records GROUP BY 1
"""


# What the input tables guarantee: columns that are never null, a first column
# whose values never repeat, and key columns whose equal values mark copies of one
# record.
TABLE_PROMISES = {
    "invoice_lines": {"filled": ["country", "invoice_date", "invoice_no", "quantity", "stock_code", "unit_price"]},
    "order_records": {"filled": ["order_id"]},
    "order_messages": {"filled": ["offset", "partition", "timestamp", "topic"], "copies": ["offset", "partition", "topic"]},
    "movie_ratings": {"filled": ["movie_id", "rated_at", "rating", "user_id"]},
    "movies": {"filled": ["movie_id"], "unique": "movie_id"},
    "server_logs": {"filled": []},
    "shop_customers": {"filled": ["customer_id"], "unique": "customer_id"},
    "card_members": {"filled": ["card_id", "member_id"], "unique": "card_id"},
    "card_transactions": {"filled": ["amount", "card_id", "transaction_dt"]},
    "ad_impressions": {"filled": ["impression_id", "impression_time"]},
    "ad_clicks": {"filled": ["click_id", "click_time"]},
    "landed_lines": {"filled": ["line_no", "path", "value"], "unique": ["path", "line_no"]},
}


def promise_checks(df: DataFrame, table: str, promise: dict) -> DataFrame:
    """One aggregate pass over ``df``: per promise, the number of violations
    (null cells, repeated key values, keys whose rows differ)."""
    checks = []
    for c in promise.get("filled", []):
        checks.append(("not_null", c, F.count_if(F.col(c).isNull())))
    unique = promise.get("unique")
    if unique:
        keys = [unique] if isinstance(unique, str) else list(unique)
        checks.append(("unique", ",".join(keys), F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))))
    copies = promise.get("copies")
    if copies:
        whole = F.count_distinct(F.struct(*[F.col(c) for c in df.columns]))
        checks.append(("copies_identical", ",".join(copies), whole - F.count_distinct(F.struct(*copies))))
    if not checks:
        return df.sparkSession.createDataFrame([], "table string, check string, columns string, violations bigint")
    row = df.agg(*[e.cast("bigint").alias(f"c{i}") for i, (_, _, e) in enumerate(checks)])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(k).alias("check"), F.lit(c).alias("columns"), F.col(f"c{i}").alias("violations")) for i, (k, c, _) in enumerate(checks)])
    )
    return row.select(stacked.alias("r")).select(F.lit(table).alias("table"), "r.check", "r.columns", "r.violations")


def table_promise_violations(spark: SparkSession, root: str) -> DataFrame:
    """Violations of every input table's promises, one row per table and check;
    zero means the promise holds over the whole table."""
    out = None
    for table, promise in TABLE_PROMISES.items():
        part = promise_checks(input_table(spark, root, table), table, promise)
        out = part if out is None else out.unionByName(part)
    return out


def _promise_sql() -> str:
    parts = []
    for table, promise in TABLE_PROMISES.items():
        for c in promise.get("filled", []):
            parts.append(f"SELECT '{table}' AS \"table\", 'not_null' AS \"check\", '{c}' AS columns, count(*) FILTER (WHERE \"{c}\" IS NULL)::BIGINT AS violations FROM {table}")
        unique = promise.get("unique")
        if unique:
            keys = [unique] if isinstance(unique, str) else list(unique)
            cols = ", ".join(f'"{k}"' for k in keys)
            parts.append(
                f"SELECT '{table}', 'unique', '{','.join(keys)}', (count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})))::BIGINT FROM {table}"
            )
        copies = promise.get("copies")
        if copies:
            cols = ", ".join(f'"{k}"' for k in copies)
            parts.append(
                f"SELECT '{table}', 'copies_identical', '{','.join(copies)}', "
                f"((SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})))::BIGINT"
            )
    return "\nUNION ALL\n".join(parts) + "\n"


TABLE_PROMISE_VIOLATIONS_SQL = _promise_sql()
