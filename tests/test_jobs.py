"""Jobs whose result SQL cannot state exactly (generated ids, approximations, file
layouts, catalog side effects), checked against brute force or round trips."""

from __future__ import annotations

import collections
import math

import pytest
from pyspark.sql import functions as F

from quarry.functions.parsing import json_string
from quarry.plans import customers, ingest, messages, order_files, orders, ratings, retail, server_logs
from tests.conftest import duck, sf_dir, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_orders_matches_brute_force(spark, folder):
    data_dir = sf_dir(folder)
    df = orders.clean_orders(spark, data_dir)
    rows = df.collect()
    ids = [r.row_id for r in rows]
    assert len(set(ids)) == len(ids)
    days = [r.order_day_epoch for r in rows if r.order_day_epoch is not None]
    assert days == sorted(days)
    # any row holding the group's lowest order id may survive
    allowed = collections.defaultdict(set)
    for day, cust, status, amount in duck(data_dir).sql(
        """
        WITH o AS (SELECT floor(epoch_us(date_trunc('day', order_date AT TIME ZONE 'UTC')) / 1000000)::BIGINT AS day, *
                   FROM order_records)
        SELECT day, order_customer_id, order_status, amount FROM o
        QUALIFY order_id = min(order_id) OVER (PARTITION BY day, order_customer_id)
        """
    ).fetchall():
        allowed[(day, cust)].add((status, amount))
    assert len(rows) == len(allowed)
    for r in rows:
        assert (r.order_status, r.amount) in allowed[(r.order_day_epoch, r.order_customer_id)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_customers_within_five_percent(spark, folder):
    data_dir = sf_dir(folder)
    got = {r.country: r.customers for r in retail.approx_distinct_customers_by_country(spark, data_dir).collect()}
    exact = dict(duck(data_dir).sql("SELECT country, count(DISTINCT customer_id) FROM invoice_lines GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert abs(got[country] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_median_rank_within_tolerance(spark, folder):
    data_dir = sf_dir(folder)
    got = {r.movie_id: (r.rating_count, r.median_rating) for r in ratings.approx_median_rating(spark, data_dir).collect()}
    lists = collections.defaultdict(list)
    for movie, rating in duck(data_dir).sql("SELECT movie_id, rating FROM movie_ratings").fetchall():
        lists[movie].append(rating)
    assert set(got) == set(lists)
    for movie, values in lists.items():
        values.sort()
        n = len(values)
        count, median = got[movie]
        assert count == n
        ranks = [i + 1 for i, v in enumerate(values) if v == median]
        assert ranks, (movie, median)
        close = any(abs(r - n / 2) <= 0.01 * n + 1 for r in ranks) or values[math.ceil(n / 2) - 1] == median
        assert close, (movie, median)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_take_order_rows_is_a_sub_multiset(spark, folder):
    data_dir = sf_dir(folder)
    got = spark_rows(orders.take_order_rows(spark, data_dir))
    assert len(got) == 20
    table = collections.Counter(spark_rows(spark.read.parquet(f"{data_dir}/order_records.parquet")))
    assert not collections.Counter(got) - table


def test_has_large_held_orders_on_empty_input(spark, data_dir):
    assert orders.has_large_held_orders(spark, data_dir, above=10**12).collect()[0].has_rows is False


def test_write_orders_capped(spark, data_dir):
    rows = [r.file_rows for r in order_files.write_orders_capped(spark, data_dir, max_rows=1000).collect()]
    total = spark.read.parquet(f"{data_dir}/order_records.parquet").count()
    assert sum(rows) == total and all(1 <= n <= 1000 for n in rows) and len(rows) >= math.ceil(total / 1000)


def test_write_orders_json_modes(spark, data_dir, tmp_path):
    target = str(tmp_path / "json")
    n = order_files.write_orders_json(spark, data_dir, target).count()
    assert order_files.write_orders_json(spark, data_dir, target, mode="append").count() == 2 * n
    assert order_files.write_orders_json(spark, data_dir, target, mode="ignore").count() == 2 * n
    assert order_files.write_orders_json(spark, data_dir, target).count() == n
    with pytest.raises(Exception):
        order_files.write_orders_json(spark, data_dir, target, mode="errorifexists")


def test_write_orders_partitioned_status_folders(spark, data_dir, tmp_path):
    target = str(tmp_path / "by_status")
    back = order_files.write_orders_partitioned(spark, data_dir, target)
    assert back.count() == spark.read.parquet(f"{data_dir}/order_records.parquet").count()
    complete = order_files.status_folder(spark, target, "COMPLETE")
    assert complete.count() > 0
    assert {r.order_status for r in complete.select("order_status").distinct().collect()} == {"COMPLETE"}
    plan = complete._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "COMPLETE" in plan


def test_write_orders_bucketed_records_buckets(spark, data_dir):
    df = order_files.write_orders_bucketed(spark, data_dir, "quarry_bucket_test.orders")
    assert df.count() == spark.read.parquet(f"{data_dir}/order_records.parquet").count()
    info = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED quarry_bucket_test.orders").collect()}
    assert info.get("Num Buckets") == "4"
    assert "order_id" in info.get("Bucket Columns", "")


def test_save_orders_table_listed_and_appends(spark, data_dir):
    n = order_files.save_orders_table(spark, data_dir, "quarry_save_test.orders").count()
    assert "orders" in [t.name for t in spark.catalog.listTables("quarry_save_test")]
    assert order_files.save_orders_table(spark, data_dir, "quarry_save_test.orders", mode="append").count() == 2 * n


def test_load_customers_binary_declared_schema(spark, data_dir):
    df = customers.load_customers_binary(spark, data_dir, "quarry_load_test.names")
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("customer_id", "bigint"), ("full_name", "string"), ("full_name_bytes", "binary")
    ]
    again = customers.load_customers_binary(spark, data_dir, "quarry_load_test.names")
    assert again.count() == spark.read.parquet(f"{data_dir}/shop_customers.parquet").count()


def test_payload_bytes_keep_quotes(spark):
    # made-up names for the test, including a quote and a backslash
    df = spark.createDataFrame([("abd",), ('a"b',), ("c\\d",), (None,)], "first_name string")
    out = df.select(F.encode(json_string(F.col("first_name")), "UTF-8").alias("p")).collect()
    assert [None if r.p is None else bytes(r.p) for r in out] == [b'"abd"', b'"a\\"b"', b'"c\\\\d"', None]


def test_friend_age_flag_function_in_catalog(spark, data_dir):
    df = ingest.friend_age_flag(spark, data_dir)
    df.count()
    assert spark.catalog.functionExists(ingest.AGE_FLAG_FUNCTION)
    got = spark.sql(f"SELECT {ingest.AGE_FLAG_FUNCTION}(25) AS a, {ingest.AGE_FLAG_FUNCTION}(26) AS b").collect()[0]
    assert (got.a, got.b) == ("N", "Y")


def test_level_code_lookup_strict_fails(spark, data_dir):
    with pytest.raises(Exception):
        server_logs.level_code_lookup(spark, data_dir, strict=True).collect()


def test_validate_quotes_outputs_cover_input(spark, data_dir):
    valid, rejected = ingest.quote_lines(spark, data_dir)
    lines = spark.read.parquet(f"{data_dir}/landed_lines.parquet").where(F.col("path").startswith("market/"))
    assert valid.count() + rejected.count() == lines.count()
    assert valid.where(F.col("error").isNotNull()).count() == 0


def test_quote_checks_on_odd_lines(spark):
    # made-up quote lines covering each rule
    lines = spark.createDataFrame(
        [
            ("ACME,Jan 5 2023,10.5",), ("ACME,JAN 5 2023,10.5",), ("ACME,Feb 30 2023,1",), ("ACME,January 5 2023,1",),
            ("ACME,Mar 05 2023,abc",), ("ACME,Mar 5 2023",), ("ACME",), (",Apr 1 2023,-2,extra",), ("",),
        ],
        "value string",
    ).withColumn("path", F.lit("x")).withColumn("line_no", F.monotonically_increasing_id())
    checks, typed = ingest.quote_checks()
    from quarry.operators.validation import validate_records

    valid, rejected = validate_records(lines, checks, typed, keep=["value"])
    errors = {r.value: r.error for r in valid.unionByName(rejected).collect()}
    assert errors == {
        "ACME,Jan 5 2023,10.5": None, "ACME,JAN 5 2023,10.5": "bad_date", "ACME,Feb 30 2023,1": "bad_date",
        "ACME,January 5 2023,1": "bad_date", "ACME,Mar 05 2023,abc": "bad_price", "ACME,Mar 5 2023": "bad_price",
        "ACME": "bad_date", ",Apr 1 2023,-2,extra": None, "": "bad_date",
    }


def test_extract_number_rules(spark):
    # made-up amount and quantity texts; expected values follow the extract's rules
    from quarry.functions.parsing import cut_quantity, german_amount, number_and_unit

    texts = ["23.739,49 EUR", "1,000", "1.234 ST", "12.50", "-2,9 ST", " 5 ST", "abc", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    number, unit = number_and_unit(F.col("t"))
    rows = df.select("t", german_amount(number).alias("a"), cut_quantity(number).alias("q"), unit.alias("u")).collect()
    got = {r.t: (None if r.a is None else float(r.a), r.q, r.u) for r in rows}
    assert got["23.739,49 EUR"] == (23739.49, 23, "EUR")
    assert got["1,000"] == (1.0, 1, "")
    assert got["1.234 ST"] == (1234.0, 1, "ST")
    assert got["12.50"] == (1250.0, 12, "")
    assert got["-2,9 ST"] == (-2.9, -2, "ST")
    assert got[" 5 ST"] == (None, None, "5")
    assert got["abc"] == (None, None, "")
    assert got[""] == (None, None, "")


def test_normalize_extract_rejects_short_lines(spark):
    # made-up extract lines: one complete (with padding and a tab), one short
    fields = ["x"] * 42
    fields[19], fields[38], fields[36] = "30.08.2021", "31.02.2023", " 131 "
    fields[39], fields[40], fields[0] = "2,000 ST", "23.739,49 EUR", "\t padded "
    lines = spark.createDataFrame([("f", 2, ";".join(fields)), ("f", 3, "a;b;c")], "path string, line_no long, value string")
    typed, rejected = ingest.normalize_extract(lines)
    row = typed.collect()[0]
    assert (row.cost_area, str(row.booking_date), row.first_registration, row.mileage) == ("padded", "2021-08-30", None, 131)
    assert (row.units, row.units_unit, float(row.revenue), row.revenue_currency) == (2, "ST", 23739.49, "EUR")
    assert len(typed.columns) == 46
    assert [(r.path, r.line_no) for r in rejected.collect()] == [("f", 3)]


def test_parse_order_messages_stores_both_outputs(spark, data_dir):
    df = messages.parse_order_messages(spark, data_dir, "quarry_parse_test.valid", "quarry_parse_test.bad")
    valid = spark.table("quarry_parse_test.valid")
    bad = spark.table("quarry_parse_test.bad")
    assert valid.count() + bad.count() == df.count()
    assert valid.where(F.col("error").isNotNull()).count() == 0
    assert bad.where(F.col("error").isNull()).count() == 0


def test_published_keys_decode_to_order_ids(spark, data_dir):
    from quarry.sources.topics import key_to_int

    df = messages.publish_orders_keyed(spark, data_dir)
    back = df.select(key_to_int(F.col("key")).alias("k"), F.split("value", ",")[0].cast("bigint").alias("id"))
    low = F.col("id").bitwiseAND(F.lit(0xFFFFFFFF))
    signed = F.when(low >= 2**31, low - 2**32).otherwise(low)
    assert back.where(F.col("k") != signed).count() == 0
    assert back.count() == spark.read.parquet(f"{data_dir}/order_records.parquet").count()


def test_topic_merge_is_idempotent(spark, data_dir):
    first = messages.topic_archive_merge(spark, data_dir)
    again = first.unionByName(messages.read_order_topic(spark, data_dir)).distinct()
    assert sorted(spark_rows(first)) == sorted(spark_rows(again))


def test_route_orders_writes_both_topics(spark, data_dir, tmp_path):
    import os

    sink = str(tmp_path / "routed")
    routed = messages.route_orders_by_status(spark, data_dir, sink)
    folders = sorted(d for d in os.listdir(sink) if d.startswith("topic="))
    assert folders == ["topic=closed_orders", "topic=completed_orders"]
    back = spark.read.parquet(sink)
    assert back.count() == routed.count()
    closed = back.where(F.col("topic") == "closed_orders").select(F.decode("value", "UTF-8").alias("v"))
    assert closed.where(~F.col("v").rlike("^[^,]*,[^,]*,[^,]*,COMPLETE(,.*)?$")).count() == 0
