"""Operators on small made-up frames and files, including nulls, ties, repeats and
malformed rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.parsing import expand_json, normalize_amounts, normalize_quantities
from quarry.functions.temporal import add_month
from quarry.functions.udf import apply_function, register_function
from quarry.operators import aggregates as agg
from quarry.operators import joins, relational
from quarry.operators.windows import running_total, trailing_total
from quarry.sources import files
from quarry.streaming.messaging import stream_route


def write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return str(path)


def test_readers(spark, tmp_path):
    # made-up files: blank lines, a header, '::' fields, a split JSON record
    lines = files.read_lines(spark, write(tmp_path / "a.txt", "x\n\n  \ny\n"))
    assert [r.value for r in lines.collect()] == ["x", "", "  ", "y"]
    csv = write(tmp_path / "c.csv", "id,name\n1,a\n2,b\n")
    assert files.read_csv(spark, csv, infer=True).dtypes == [("id", "int"), ("name", "string")]
    assert files.read_csv(spark, csv, header=False, names=["i", "n"]).count() == 3
    typed = files.read_csv_typed(spark, csv, "key int, label string")
    assert typed.columns == ["key", "label"] and typed.collect()[0].key == 1
    js = write(tmp_path / "p.json", '{"id": 1, "n": "a"}\n{"id": 2, "n": "b\n"}\n{"id": 3}\n')
    got = files.read_json(spark, js, "id long, n string").collect()
    assert sorted(r.id for r in got) == [1, 3]
    dat = write(tmp_path / "f.dat", "0::Ann::33::100\n1::Bob::x::5\n2::Cy\n")
    rows = files.read_delimited(spark, dat, "::", {"name": (1, "string"), "age": (2, "int")}).collect()
    assert [(r.name, r.age) for r in rows] == [("Ann", 33), ("Bob", None), ("Cy", None)]
    txt = write(tmp_path / "o.txt", "1 2013-07-25\t11599,CLOSED\nbad line\n")
    parsed = files.read_pattern(spark, txt, r"(\S+) (\S+)\t(\S+),(\S+)", {"id": (1, "int"), "status": (4, "string")}).collect()
    assert [(r.matched, r.id, r.status) for r in parsed] == [(True, 1, "CLOSED"), (False, None, None)]


def test_run_sql_and_relational(spark):
    # made-up orders with a repeated customer and a null status
    df = spark.createDataFrame(
        [(1, 10, "F"), (2, 10, "O"), (3, 11, None), (3, 11, None)], "id long, cust long, status string"
    )
    out = files.run_sql(spark, "SELECT cust, count(*) AS n FROM t GROUP BY cust", t=df)
    assert sorted(tuple(r) for r in out.collect()) == [(10, 2), (11, 2)]
    assert relational.project(df, "id", "concat(status, '_STATUS') AS label").columns == ["id", "label"]
    assert relational.filter_rows(df, "cust > 10").count() == 2
    edited = relational.edit_columns(df, add={"x": "id * 2"}, rename={"cust": "customer"}, drop=["status"])
    assert edited.columns == ["id", "customer", "x"]
    with pytest.raises(ValueError):
        relational.conform(df, "id long, missing string")
    assert relational.conform(df, "status string, id int").dtypes == [("status", "string"), ("id", "int")]
    assert relational.has_rows(df) and not relational.has_rows(df.where("id < 0"))
    one = relational.dedupe(df, ["cust"], order_by=["id"]).collect()
    assert sorted((r.cust, r.id) for r in one) == [(10, 1), (11, 3)]
    assert relational.merge_distinct(df, df).count() == 3
    filled = relational.fill_nulls(df, {"status": "none"}).where("status = 'none'").count()
    assert filled == 2
    ids = relational.add_row_id(df).select("row_id").distinct().count()
    assert ids == 4


def test_cells_keep_null_values(spark):
    # made-up employee rows with a null cell
    df = spark.createDataFrame([(1, "Ann", None), (2, "Bob", 30)], "id int, name string, age int")
    cells = sorted(tuple(r) for r in relational.to_cells(df, "id").collect())
    assert cells == [("1", "cf", "age", None), ("1", "cf", "name", "Ann"), ("2", "cf", "age", "30"), ("2", "cf", "name", "Bob")]


def test_top_k_breaks_ties_by_key(spark):
    # made-up word counts with ties
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), ("d", 1)], "word string, n long")
    top = relational.top_k(df, "n", 3, ties=["word"], rank="rank").collect()
    assert [(r.rank, r.word) for r in top] == [(1, "c"), (2, "a"), (3, "b")]
    assert [r.word for r in relational.sort_rows(df, F.col("n").desc(), "word").collect()] == ["c", "a", "b", "d"]
    assert relational.take_rows(df, 2).count() == 2


def test_joins(spark):
    # made-up orders and customers with orphans on both sides
    orders = spark.createDataFrame([(1, 10), (2, 11), (3, None)], "order_id long, cust long")
    custs = spark.createDataFrame([(10, "x"), (12, "z")], "customer_id long, city string")
    assert joins.inner_join(orders, custs.withColumnRenamed("customer_id", "cust"), "cust").count() == 1
    merged = joins.inner_join(orders, custs.withColumnRenamed("customer_id", "cust"), "cust", merge=True)
    assert "SortMergeJoin" in merged._jdf.queryExecution().executedPlan().toString()
    assert joins.outer_join(orders, custs, "cust", "customer_id", "full").count() == 4
    b = joins.broadcast_join(orders, custs.withColumnRenamed("customer_id", "cust"), "cust")
    assert b.count() == 1
    assert joins.anti_join(orders, custs, "cust", "customer_id").count() == 2
    assert joins.semi_join(orders, custs, "cust", "customer_id").count() == 1
    logs = spark.createDataFrame([("ERROR",), ("WARN",), ("INFO",)], "level string")
    assert sorted(tuple(r) for r in joins.lookup(logs, {"ERROR": 0, "WARN": 1}, "level", "code").collect()) == [("ERROR", 0), ("WARN", 1)]
    with pytest.raises(Exception):
        joins.lookup(logs, {"ERROR": 0, "WARN": 1}, "level", "code", strict=True).collect()
    words = spark.createDataFrame([("the",), ("spark",), (None,)], "w string")
    stop = spark.createDataFrame([("the",)], "value string")
    assert sorted(str(r.w) for r in joins.exclude_terms(words, "w", stop).collect()) == ["None", "spark"]


def test_aggregates(spark):
    # made-up ages and friend counts: 8 rows of age 18 total 2747 -> 343 by integer division
    friends = [347, 340, 340, 343, 343, 344, 345, 345]
    assert sum(friends) == 2747
    df = spark.createDataFrame([(18, f) for f in friends] + [(20, 5)], "age int, friends long")
    got = {r.age: r.avg for r in agg.average_by_key(df, "age", "friends").collect()}
    assert got == {18: 343, 20: 5}
    lines = spark.createDataFrame([("ERROR: x",), ("WARN: y",), ("ERROR:",), ("",), ("no colon",), ("warn: z",)], "value string")
    levels = {r.level: r.line_count for r in agg.level_counts(lines).collect()}
    assert levels == {"ERROR": 2, "WARN": 1, "": 1, "no colon": 1, "warn": 1}
    assert tuple(agg.blank_line_count(lines.union(spark.createDataFrame([("  ",)], "value string"))).collect()[0]) == (1, 7)
    keys = spark.createDataFrame([("a",)] * 50 + [("b",)] * 3 + [(None,)] * 2, "k string")
    plain = {r.k: r["count"] for r in keys.groupBy("k").count().collect()}
    for salts in (1, 3, 17):
        assert {r.k: r["count"] for r in agg.salted_count(keys, "k", salts).collect()} == plain
    ts = spark.createDataFrame(
        [("WARN", "2016-12-31 04:19:32"), ("WARN", "2015-12-01 00:00:00"), ("INFO", "2015-05-01 10:00:00")], "level string, t string"
    ).select("level", F.to_timestamp("t").alias("ts"))
    monthly = sorted(tuple(r) for r in agg.monthly_counts(ts, "level", "ts").collect())
    assert monthly == [("INFO", 5, "May", 1), ("WARN", 12, "December", 2)]
    piv = agg.pivot_counts(ts.select("level", F.month("ts").alias("m")), "level", "m", values=[5, 12], names=["May", "December"])
    assert sorted(tuple(r) for r in piv.collect()) == [("INFO", 1, None), ("WARN", None, 2)]
    hist = agg.collect_by_key(ts, "level", "ts", "dates", "n").where("level = 'WARN'").collect()[0]
    assert hist.n == 2 and hist.dates == sorted(hist.dates)
    inv = spark.createDataFrame([("1", 2, 1.005), ("1", -1, 2.0), ("C2", 3, 0.1)], "inv string, qty int, price double")
    summary = agg.sales_summary(inv, "inv", "qty", "price").collect()[0]
    assert (summary.line_count, summary.total_quantity, summary.distinct_invoices) == (3, 4, 2)
    totals = {r.inv: float(r.invoice_value) for r in agg.invoice_totals(inv, ["inv"], "qty", "price").collect()}
    assert totals == {"1": 0.02, "C2": 0.3}


def test_windows(spark):
    # made-up weekly values with a refund and a missing week
    df = spark.createDataFrame([("IT", 1, 427.8), ("IT", 2, -17.0), ("IT", 4, 383.7)], "c string, w int, v double")
    run = [round(r.running_total, 2) for r in running_total(df, "c", "w", "v").orderBy("w").collect()]
    assert run == [427.8, 410.8, 794.5]
    trail = [round(r.trailing_total, 2) for r in trailing_total(df, "c", "w", "v", 1).orderBy("w").collect()]
    assert trail == [427.8, 410.8, 366.7]


def test_json_and_number_columns(spark):
    # made-up JSON and money texts, one of them malformed on purpose
    df = spark.createDataFrame([(1, '{"a": 1, "b": "x"}'), (2, "{broken")], "id int, j string")
    out = sorted(tuple(r) for r in expand_json(df, "j", "a int, b string", keep_corrupt=True).collect())
    assert out == [(1, 1, "x", None), (2, None, None, "{broken")]
    money = spark.createDataFrame([("23.739,49 EUR", "2,000 ST")], "rev string, units string")
    row = normalize_quantities(normalize_amounts(money, ["rev"]), ["units"]).collect()[0]
    assert (float(row.rev), row.CURR_rev, row.units, row.UNIT_units) == (23739.49, "EUR", 2, "ST")


def test_user_functions(spark):
    # made-up people; age 25 is not above 25
    df = spark.createDataFrame([("a", 30), ("b", 25), ("c", None)], "name string, age int")
    flagged = apply_function(df, "flag", lambda age: None if age is None else ("Y" if age > 25 else "N"), "string", "age")
    assert sorted((r.name, r.flag) for r in flagged.collect()) == [("a", "Y"), ("b", "N"), ("c", None)]
    register_function(spark, "older_than_25", lambda age: None if age is None else age > 25, "boolean")
    df.createOrReplaceTempView("people_t")
    assert spark.sql("SELECT count(*) FROM people_t WHERE older_than_25(age)").collect()[0][0] == 1
    assert spark.catalog.functionExists("older_than_25")


def test_route_rule(spark):
    # made-up order messages: exact match only
    df = spark.createDataFrame([("1,t,5,COMPLETE",), ("2,t,5,COMPLETE ",), ("3,t",), ("",)], "value string")
    from quarry.functions.parsing import field, split_fields

    routed = stream_route(df, field(split_fields("value", ","), 3) == "COMPLETE", "closed_orders", "completed_orders")
    assert [r.target_topic for r in routed.collect()] == ["closed_orders", "completed_orders", "completed_orders", "completed_orders"]


def test_file_sinks(spark, tmp_path):
    from quarry.sources import sinks

    df = spark.createDataFrame([(i, "F" if i % 2 else "O") for i in range(10)], "id int, s string")
    p = sinks.write_partitioned(df, str(tmp_path / "p"), "s")
    assert sorted(d for d in os.listdir(p) if d.startswith("s=")) == ["s=F", "s=O"]
    c = sinks.write_capped(df, str(tmp_path / "c"), 3)
    sizes = [r.file_rows for r in sinks.rows_per_file(spark, c).collect()]
    assert sum(sizes) == 10 and max(sizes) <= 3


def test_top_k_per_group_matches_single_phase(spark):
    # made-up spend rows: one hot group, ties on value
    rows = [("hot", i, float(i % 7)) for i in range(500)] + [("cold", i, 1.0) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, id long, v double")
    got = sorted(tuple(r) for r in relational.top_k_per_group(df, ["g"], "v", 4, ties=["id"], buckets=8).select("g", "rank", "id").collect())
    from pyspark.sql import Window

    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("id"))
    want = sorted(tuple(r) for r in df.withColumn("rank", F.row_number().over(w)).where("rank <= 4").select("g", "rank", "id").collect())
    assert got == want


def test_only_small_sides_are_broadcast(spark, tmp_path):
    spark.range(1000).write.parquet(f"{tmp_path}/ids")
    ids = spark.read.parquet(f"{tmp_path}/ids")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for limit, small in (("1MB", True), ("100B", False)):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
            plan = joins.broadcast_join(ids, ids.select("id"), "id")._jdf.queryExecution().executedPlan().toString()
            assert ("BroadcastHashJoin" in plan) == small
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_month_from_unpadded_text_and_date_formats(spark):
    # made-up log times, padded and unpadded, one impossible
    df = spark.createDataFrame([("2015-5-21 10:00:00",), ("2016-03-07",), ("2016-13-07 08:01:02",)], "t string")
    got = [(r.month_num, r.month_name) for r in add_month(df, "t").collect()]
    assert got == [(5, "May"), (3, "March"), (None, None)]
    from quarry.functions.parsing import strict_date

    dates = spark.createDataFrame([("Jan 5 2023",), ("2023-01-06",), ("Feb 30 2023",)], "t string")
    parsed = [str(r[0]) for r in dates.select(strict_date("t", ["MMM d yyyy", "yyyy-MM-dd"])).collect()]
    assert parsed == ["2023-01-05", "2023-01-06", "None"]


def test_archive_keeps_partition_copy(spark):
    from quarry.sources.topics import archive_topic

    # made-up topic records
    df = spark.createDataFrame([(b"k", "v", "orders", 1, 5)], "key binary, value string, topic string, partition int, offset long")
    back = archive_topic(df, "quarry_archive_test.records", keep_copy="source_partition")
    assert back.columns[-1] == "partition" and back.collect()[0].source_partition == 1


def test_clean_orders_operator(spark):
    # made-up orders: two on the same customer and day, one with a time of day
    df = spark.createDataFrame(
        [(1, "2021-02-17 00:00:00", 7, "CLOSED"), (2, "2021-02-17 13:45:00", 7, "COMPLETE"), (3, "2021-02-18 00:00:00", 7, "NEW"), (4, None, None, "X")],
        "order_id long, d string, order_customer_id long, order_status string",
    ).select("order_id", F.to_timestamp("d").alias("order_date"), "order_customer_id", "order_status")
    rows = relational.clean_orders(df).collect()
    assert [(r.order_day_epoch, r.order_status) for r in rows] == [(None, "X"), (1613520000, "CLOSED"), (1613606400, "NEW")]
    assert "order_id" not in rows[0].asDict() and len({r.row_id for r in rows}) == 3


def test_json_lines_must_be_one_whole_object(spark):
    # made-up JSON lines, most of them malformed on purpose
    values = [
        '{"id":1} x', '{"id":2}{"id":3}', '[{"id":4}]', '{"id":5,"n":"7"}', '{"id":6,"n":7.5}',
        '  {"id":8}  ', "null", '{"id":11,"n":3}', '{"id":12', '{"id":13},{"id":14}', '"str"', "",
    ]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = sorted(tuple(r) for r in files.parse_json_lines(df, "id long, n long").collect())
    assert got == [(8, None), (11, 3)]


def test_dead_letter_split(spark):
    # made-up quote records, two of them invalid on purpose
    from quarry.plans.ingest import quote_checks
    from quarry.streaming.messaging import record_outcomes, stream_dead_letters

    recs = spark.createDataFrame(
        [(0, 1, dt.datetime(2024, 1, 2, 3, 4, 5, 678000), "ACME,Jan 5 2023,1.5"), (0, 2, dt.datetime(2024, 1, 2), 'A"B,Feb 30 2023,1'),
         (1, 3, dt.datetime(2024, 1, 2), "ZEN,Mar 1 2023,x")],
        "partition int, offset long, timestamp timestamp, value string",
    )
    checks, typed = quote_checks()
    valid, dead = stream_dead_letters(recs, checks, typed)
    assert [(r.offset, r.company, r.price) for r in valid.collect()] == [(1, "ACME", 1.5)]
    letters = {r.offset: (r.error, r.dead_letter) for r in dead.collect()}
    assert letters[2] == ("bad_date", '{"timestamp":"2024-01-02 00:00:00.000","data":"A\\"B,Feb 30 2023,1","error":"bad_date"}')
    assert letters[3][0] == "bad_price"
    outcomes = sorted((r.offset, r.outcome) for r in record_outcomes(recs, checks, typed).collect())
    assert outcomes == [(1, "valid"), (2, "dead_letter"), (3, "dead_letter")]


def test_collect_by_key_in_chunks_keeps_order(spark):
    # made-up order dates for two customers, unsorted, with repeats and a null
    rows = [(1, "2024-03-05"), (1, "2024-01-09"), (1, "2024-03-01"), (1, "2024-01-09"), (1, None), (2, None), (1, "2023-12-31")]
    df = spark.createDataFrame(rows, "k long, d string").select("k", F.to_date("d").alias("d"))
    chunked = agg.collect_by_key(df, "k", "d", "dates", "n", chunk=F.trunc("d", "month"))
    plain = agg.collect_by_key(df, "k", "d", "dates", "n")
    got = {r.k: ([str(x) for x in r.dates], r.n) for r in chunked.collect()}
    assert got == {1: (["2023-12-31", "2024-01-09", "2024-01-09", "2024-03-01", "2024-03-05"], 5), 2: ([], 0)}
    assert got == {r.k: ([str(x) for x in r.dates], r.n) for r in plain.collect()}


def test_integer_mean_is_the_floor_of_exact_sums(spark):
    near_three = spark.range(3_000_000).select(F.lit(1).alias("age"), F.when(F.col("id") == 0, 2).otherwise(3).alias("friends"))
    assert agg.average_by_key(near_three, "age", "friends").first().avg == 2
    below_zero = spark.createDataFrame([(1, -1), (1, -2), (2, None)], "age int, friends int")
    assert {r.age: r.avg for r in agg.average_by_key(below_zero, "age", "friends").collect()} == {1: -2, 2: None}


def test_python_functions_keep_large_integers_and_nan(spark):
    rows = spark.createDataFrame([(9007199254740993, float("nan")), (None, 1.0)], "n long, x double").coalesce(1)
    assert [r.m for r in apply_function(rows, "m", lambda n: n, "long", "n").collect()] == [9007199254740993, None]
    assert [r.m for r in apply_function(rows, "m", lambda x: str(x), "string", "x").collect()] == ["nan", "1.0"]
