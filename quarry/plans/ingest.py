"""Ingestion of landed text files into typed tables: '::' profiles, regex-shaped
order lines, headerless purchase CSV, player JSON lines, stock quotes and the ';'
vehicle sales extract. Bad lines are kept apart with a reason or flag, never fail
the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import (
    DECIMAL_PATTERN,
    cut_quantity,
    decimal_number,
    field,
    german_amount,
    number_and_unit,
    split_fields,
    strict_date,
    trim_control,
    whole_integer,
)
from quarry.functions.udf import register_sql_function
from quarry.operators.aggregates import average_by_key, totals_above, value_counts
from quarry.operators.validation import validate_records
from quarry.sources.files import parse_json_lines, parse_pattern
from quarry.session import scratch_path
from quarry.sources.tables import landed_files

# ---------------------------------------------------------------- profiles


def friend_profiles(spark: SparkSession, root: str) -> DataFrame:
    """``id::name::age::friends`` lines with their fields, ``n_fields`` and line key."""
    lines = landed_files(spark, root, "social/friends")
    parts = split_fields("value", "::")
    return lines.select(
        "path",
        "line_no",
        F.size(parts).alias("n_fields"),
        field(parts, 1).alias("name"),
        whole_integer(field(parts, 2), "int").alias("age"),
        whole_integer(field(parts, 3), "bigint").alias("friends"),
    )


def average_friends_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Mean friend count per age by integer division (floor of sum / lines), over lines
    with at least 4 fields and whole-number age and friends."""
    usable = friend_profiles(spark, root).where(
        (F.col("n_fields") >= 4) & F.col("age").isNotNull() & F.col("friends").isNotNull()
    )
    out = average_by_key(usable, "age", "friends", truncate=True, name="avg_friends")
    return out.orderBy(F.col("avg_friends").desc(), F.col("age").asc())


_PROFILES_SQL = r"""
WITH p AS (
  SELECT path, line_no, string_split(value, '::') AS f
  FROM landed_lines WHERE starts_with(path, 'social/friends'))
"""

AVERAGE_FRIENDS_BY_AGE_SQL = _PROFILES_SQL + r"""
SELECT f[3]::INTEGER AS age, floor(sum(f[4]::BIGINT) / count(*))::BIGINT AS avg_friends
FROM p
WHERE len(f) >= 4 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+')
GROUP BY 1
"""

AGE_FLAG_FUNCTION = "age_flag"


def friend_age_flag(spark: SparkSession, root: str, function: str = AGE_FLAG_FUNCTION) -> DataFrame:
    """Each profile line flagged 'Y' when the age is above 25, 'N' otherwise, null
    when the age is unknown. The flag is a SQL function registered in the session
    catalog under ``function``, so SQL users call the same rule."""
    register_sql_function(spark, function, "age INT", "STRING", "CASE WHEN age > 25 THEN 'Y' WHEN age <= 25 THEN 'N' END")
    profiles = friend_profiles(spark, root)
    return profiles.select("path", "line_no", "name", "age", F.call_function(function, F.col("age")).alias("flag"))


FRIEND_AGE_FLAG_SQL = _PROFILES_SQL + r"""
SELECT path, line_no, f[2] AS name, age,
       CASE WHEN age > 25 THEN 'Y' WHEN age <= 25 THEN 'N' END AS flag
FROM (SELECT *, CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS age FROM p)
"""

# ---------------------------------------------------------------- order text

# 'id date<TAB>customer,status': four runs of non-space characters.
ORDER_LINE_PATTERN = r"^(\S+) (\S+)\t(\S+),(\S+)$"


def parse_order_text(spark: SparkSession, root: str) -> DataFrame:
    """Mixed-delimiter order lines parsed into typed columns; ``matched`` flags lines
    of the wrong shape, whose fields are null. The date run is not checked."""
    lines = landed_files(spark, root, "orders/")
    fields = {"order_id": (1, "bigint"), "customer_id": (3, "bigint"), "order_status": (4, "string")}
    return parse_pattern(lines, ORDER_LINE_PATTERN, fields, keep=["path", "line_no"])


def land_order_text(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Parse the order text lines and write matched lines to ``<target>/orders`` and
    unmatched ones (path and line number) to ``<target>/unmatched``; returns both,
    read back."""
    target = target or scratch_path(spark, "order-text")
    parsed = parse_order_text(spark, root)
    write_split(parsed.where(F.col("matched")), parsed.where(~F.col("matched")).select("path", "line_no", "matched"), target, ("orders", "unmatched"))
    back = spark.read.parquet(f"{target}/orders")
    bad = spark.read.parquet(f"{target}/unmatched")
    return back.unionByName(bad, allowMissingColumns=True).select(*parsed.columns)


def write_split(first: DataFrame, second: DataFrame, target: str, names: tuple[str, str]) -> None:
    """Write two outputs of one job side by side below ``target``."""
    first.write.mode("overwrite").parquet(f"{target}/{names[0]}")
    second.write.mode("overwrite").parquet(f"{target}/{names[1]}")


_ORDER_TEXT_SQL = r"""
WITH m AS (
  SELECT path, line_no, regexp_full_match(value, '(\S+) (\S+)\t(\S+),(\S+)') AS matched,
         regexp_extract(value, '^(\S+) (\S+)\t(\S+),(\S+)$', ['id', 'dt', 'cust', 'status']) AS g
  FROM landed_lines WHERE starts_with(path, 'orders/'))
"""

PARSE_ORDER_TEXT_SQL = _ORDER_TEXT_SQL + r"""
SELECT path, line_no, matched,
       CASE WHEN matched AND regexp_full_match(g.id, '[+-]?[0-9]+') THEN TRY_CAST(g.id AS BIGINT) END AS order_id,
       CASE WHEN matched AND regexp_full_match(g.cust, '[+-]?[0-9]+') THEN TRY_CAST(g.cust AS BIGINT) END AS customer_id,
       CASE WHEN matched THEN g.status END AS order_status
FROM m
"""


def order_text_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Matched order text lines per status as captured."""
    parsed = parse_order_text(spark, root).where(F.col("matched"))
    return value_counts(parsed, "order_status", "order_count")


ORDER_TEXT_STATUS_COUNTS_SQL = _ORDER_TEXT_SQL + """
SELECT g.status AS order_status, count(*)::BIGINT AS order_count FROM m WHERE matched GROUP BY 1
"""

# ---------------------------------------------------------------- purchases

PURCHASE_FIELDS = {"customer_id": (0, "bigint"), "product_id": (1, "bigint"), "amount_spent": (2, "decimal(10,2)")}


def purchases_typed_load(spark: SparkSession, root: str) -> DataFrame:
    """Headerless purchase CSV lines typed by position; a missing or unconvertible
    field is null and the rest of the line is kept."""
    lines = landed_files(spark, root, "shop/customer_purchases")
    parts = split_fields("value", ",")
    amount = field(parts, 2)
    return lines.select(
        "path",
        "line_no",
        whole_integer(field(parts, 0), "bigint").alias("customer_id"),
        whole_integer(field(parts, 1), "bigint").alias("product_id"),
        F.when(amount.rlike(DECIMAL_PATTERN), amount.try_cast("decimal(10,2)")).alias("amount_spent"),
    )


_PURCHASES_SQL = r"""
WITH p AS (
  SELECT path, line_no,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS customer_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS product_id,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[3] AS DECIMAL(10,2)) END AS amount_spent
  FROM (SELECT path, line_no, string_split(value, ',') AS f FROM landed_lines
        WHERE starts_with(path, 'shop/customer_purchases')))
"""

PURCHASES_TYPED_LOAD_SQL = _PURCHASES_SQL + "SELECT * FROM p\n"


def premium_customers(spark: SparkSession, root: str, above: float = 5000) -> DataFrame:
    """Customers whose exact total purchase amount is strictly above ``above``."""
    purchases = purchases_typed_load(spark, root).where(
        F.col("customer_id").isNotNull() & F.col("amount_spent").isNotNull()
    )
    return totals_above(purchases, "customer_id", "amount_spent", above, "total_spent")


PREMIUM_CUSTOMERS_SQL = _PURCHASES_SQL + """
SELECT customer_id, sum(amount_spent)::DECIMAL(18,2) AS total_spent FROM p
WHERE customer_id IS NOT NULL AND amount_spent IS NOT NULL
GROUP BY customer_id HAVING sum(amount_spent) > 5000
"""

# ---------------------------------------------------------------- players

PLAYER_SCHEMA = "player_id bigint, player_name string, age bigint, role string, team_id bigint, country string"


def players_json_load(spark: SparkSession, root: str) -> DataFrame:
    """Player JSON lines with a declared schema; halves of split records and records
    with a wrongly typed field are dropped, missing fields are null."""
    lines = landed_files(spark, root, "players/")
    return parse_json_lines(lines, PLAYER_SCHEMA)


PLAYERS_JSON_LOAD_SQL = """
WITH j AS (
  SELECT value::JSON AS v FROM landed_lines
  WHERE starts_with(path, 'players/') AND json_valid(value) AND json_type(value::JSON) = 'OBJECT')
SELECT (v->>'player_id')::BIGINT AS player_id, v->>'player_name' AS player_name, (v->>'age')::BIGINT AS age,
       v->>'role' AS role, (v->>'team_id')::BIGINT AS team_id, v->>'country' AS country
FROM j
WHERE coalesce(json_type(v, 'player_id') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
  AND coalesce(json_type(v, 'age') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
  AND coalesce(json_type(v, 'team_id') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
"""

# ---------------------------------------------------------------- quotes

# English three-letter month, capitalised, one- or two-digit day, four-digit year.
QUOTE_DATE_SHAPE = r"^[A-Z][a-z]{2} [0-9]{1,2} [0-9]{4}$"


def quote_checks(value: str = "value"):
    """Ordered checks and typed fields of a ``company,MMM d yyyy,price`` line."""
    parts = split_fields(value, ",")
    quote_date = strict_date(field(parts, 1), "MMM d yyyy", QUOTE_DATE_SHAPE)
    price = decimal_number(field(parts, 2), "double")
    checks = [("bad_date", quote_date.isNotNull()), ("bad_price", price.isNotNull())]
    typed = {"company": field(parts, 0), "quote_date": quote_date, "price": price}
    return checks, typed


def quote_lines(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)`` quote lines of the market files, with reasons."""
    lines = landed_files(spark, root, "market/")
    checks, typed = quote_checks()
    return validate_records(lines, checks, typed, keep=["path", "line_no"])


def validate_quotes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every quote line typed, or with the reason of its first failing field. Valid
    and rejected lines are delivered as two outputs, ``<target>/valid`` and
    ``<target>/rejected``; the result is both, read back."""
    target = target or scratch_path(spark, "quotes")
    valid, rejected = quote_lines(spark, root)
    write_split(valid, rejected, target, ("valid", "rejected"))
    return spark.read.parquet(f"{target}/valid").unionByName(spark.read.parquet(f"{target}/rejected"))


_QUOTES_SQL = r"""
WITH q AS (
  SELECT path, line_no, f[1] AS company,
         CASE WHEN regexp_full_match(f[2], '[A-Z][a-z]{2} [0-9]{1,2} [0-9]{4}')
              THEN try_strptime(f[2], '%b %d %Y')::DATE END AS d,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[3] AS DOUBLE) END AS p
  FROM (SELECT path, line_no, string_split(value, ',') AS f FROM landed_lines WHERE starts_with(path, 'market/'))),
v AS (
  SELECT *, CASE WHEN d IS NULL THEN 'bad_date' WHEN p IS NULL THEN 'bad_price' END AS error FROM q)
"""

VALIDATE_QUOTES_SQL = _QUOTES_SQL + """
SELECT path, line_no,
       CASE WHEN error IS NULL THEN company END AS company,
       CASE WHEN error IS NULL THEN d END AS quote_date,
       CASE WHEN error IS NULL THEN p END AS price, error
FROM v
"""


def quote_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price count, range and mean of each company from valid quote lines."""
    valid, _ = quote_lines(spark, root)
    return valid.groupBy("company", F.trunc("quote_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("quote_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )


QUOTE_MONTHLY_SUMMARY_SQL = _QUOTES_SQL + """
SELECT company, date_trunc('month', d)::DATE AS month, count(*)::BIGINT AS quote_count,
       min(p) AS min_price, max(p) AS max_price, avg(p) AS avg_price
FROM v WHERE error IS NULL GROUP BY 1, 2
"""

# ---------------------------------------------------------------- sales extract

# Field names of the ';' vehicle sales extract, in file order (42 fields).
EXTRACT_FIELDS = [
    "cost_area", "cost_area_t", "channel", "channel_t", "alliance", "alliance_t",
    "sales_region", "sales_region_t", "vin", "model_code", "model_code_t", "body", "body_t",
    "series", "series_t", "sub_division", "sub_division_t", "vehicle_group", "vehicle_group_t",
    "booking_date", "division", "division_t", "financing", "financing_t", "trade_group",
    "trade_group_t", "deal_type", "deal_type_t", "drive", "drive_t", "order_no", "seller",
    "hub_flag", "hub_flag_t", "certified", "certified_t", "mileage", "intake_month",
    "first_registration", "units", "revenue", "extracted_at",
]
EXTRACT_DATES = ("booking_date", "first_registration")
EXTRACT_DATE_SHAPE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"
EXTRACT_INTEGERS = ("mileage",)


def normalize_extract(lines: DataFrame, fields=EXTRACT_FIELDS, sep: str = ";", precision: int = 9) -> tuple[DataFrame, DataFrame]:
    """Map extract lines onto the typed table. Returns ``(typed, rejected)``:
    lines with fewer fields than the extract has are rejected with path and line
    number; extra fields are ignored.

    Text fields are stripped of characters 0-32 at both ends; the two dates are
    strict ``dd.MM.yyyy``; ``units`` splits into an integer (cut at its first ``,`` or
    ``.``) and a unit; ``revenue`` into a German-format decimal and a currency."""
    parts = split_fields("value", sep)
    staged = lines.select("path", "line_no", parts.alias("_f"))
    ok = F.size("_f") >= len(fields)
    cols = []
    for i, name in enumerate(fields):
        raw = F.get(F.col("_f"), i)
        text = trim_control(raw)
        if name in EXTRACT_DATES:
            cols.append(strict_date(text, "dd.MM.yyyy", EXTRACT_DATE_SHAPE).alias(name))
        elif name in EXTRACT_INTEGERS:
            cols.append(whole_integer(text, "int").alias(name))
        elif name == "units":
            number, unit = number_and_unit(raw)
            cols += [cut_quantity(number, "int").alias("units"), unit.alias("units_unit")]
        elif name == "revenue":
            number, unit = number_and_unit(raw)
            cols += [german_amount(number, precision, 2).alias("revenue"), unit.alias("revenue_currency")]
        else:
            cols.append(text.alias(name))
    typed = staged.where(ok).select("path", "line_no", *cols)
    rejected = staged.where(~ok).select("path", "line_no", F.size("_f").alias("n_fields"))
    return typed, rejected


def extract_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of the extract files (each file's header line 1 left out)."""
    return landed_files(spark, root, "extract/").where(F.col("line_no") > 1)


def normalize_sales_extract(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The vehicle sales extract as a typed 44-column table (plus path and line),
    written to ``<target>/sales`` with short lines kept apart in
    ``<target>/rejected``; returns the typed table read back."""
    target = target or scratch_path(spark, "sales-extract")
    typed, rejected = normalize_extract(extract_lines(spark, root))
    write_split(typed, rejected, target, ("sales", "rejected"))
    return spark.read.parquet(f"{target}/sales")


def _extract_sql() -> str:
    trim = "regexp_replace(f[{i}], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    cols = []
    for i, name in enumerate(EXTRACT_FIELDS, start=1):
        t = trim.format(i=i)
        if name in EXTRACT_DATES:
            cols.append(
                f"CASE WHEN regexp_full_match({t}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}') "
                f"THEN try_strptime({t}, '%d.%m.%Y')::DATE END AS {name}"
            )
        elif name in EXTRACT_INTEGERS:
            cols.append(f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END AS {name}")
        elif name == "units":
            head = f"regexp_extract(split_part(f[{i}], ' ', 1), '^([^,.]*)', 1)"
            cols.append(f"CASE WHEN regexp_full_match({head}, '[+-]?[0-9]+') THEN TRY_CAST({head} AS INTEGER) END AS units")
            cols.append(f"coalesce(string_split(f[{i}], ' ')[2], '') AS units_unit")
        elif name == "revenue":
            num = f"replace(replace(split_part(f[{i}], ' ', 1), '.', ''), ',', '.')"
            cols.append(
                f"CASE WHEN regexp_full_match({num}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({num} AS DECIMAL(9,2)) END AS revenue"
            )
            cols.append(f"coalesce(string_split(f[{i}], ' ')[2], '') AS revenue_currency")
        else:
            cols.append(f"{t} AS {name}")
    body = ",\n       ".join(cols)
    return (
        "SELECT path, line_no,\n       " + body + "\n"
        "FROM (SELECT path, line_no, string_split(value, ';') AS f FROM landed_lines\n"
        "      WHERE starts_with(path, 'extract/') AND line_no > 1)\n"
        f"WHERE len(f) >= {len(EXTRACT_FIELDS)}\n"
    )


NORMALIZE_SALES_EXTRACT_SQL = _extract_sql()

LAND_ORDER_TEXT_SQL = PARSE_ORDER_TEXT_SQL
