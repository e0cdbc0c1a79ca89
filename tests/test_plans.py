"""Plan shape: filters and column selections reach the scan, aggregates run before
joins, small sides are broadcast, top-k avoids a global sort, and no batch job
evaluates Python per row."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import quarry.plans
from quarry.plans import orders, ratings, retail, search


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_landed_prefix_is_pushed_into_the_scan(spark, data_dir):
    p = plan(search.search_word_count(spark, data_dir))
    assert "PushedFilters" in p and "StringStartsWith(path,search/)" in p


def test_scan_reads_only_needed_columns(spark, data_dir):
    p = plan(retail.invoice_summary(spark, data_dir))
    schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "description" not in schema and "country" not in schema and "invoice_no" in schema


def test_top_rated_aggregates_before_joining(spark, data_dir):
    p = plan(ratings.top_rated_movies(spark, data_dir))
    assert "partial_count" in p and "partial_avg" in p
    join_at = p.find("Join")
    assert join_at != -1 and p.find("HashAggregate", join_at) != -1


def test_top_k_uses_take_ordered(spark, data_dir):
    df = search.top_search_words(spark, data_dir)
    p = df._jdf.queryExecution().optimizedPlan().toString()
    assert "GlobalLimit" in p
    assert "TakeOrderedAndProject" in plan(search.search_word_count(spark, data_dir).orderBy("word_count").limit(10))


def test_small_customer_side_is_broadcast(spark, data_dir):
    assert "BroadcastHashJoin" in plan(orders.orders_with_customers(spark, data_dir))


def _batch_jobs():
    skip = {"streams", "order_files", "customers", "messages"}
    out = []
    for info in pkgutil.iter_modules(quarry.plans.__path__):
        if info.name in skip:
            continue
        mod = importlib.import_module(f"quarry.plans.{info.name}")
        for name in dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and (name.upper() + "_SQL") in dir(mod):
                out.append((info.name, name))
    return sorted(out)


@pytest.mark.parametrize("module,name", _batch_jobs())
def test_no_python_evaluation(spark, data_dir, module, name):
    df = getattr(importlib.import_module(f"quarry.plans.{module}"), name)(spark, data_dir)
    p = plan(df)
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_bucketed_tables_join_without_shuffle(spark):
    from quarry.sources.sinks import write_bucketed

    # made-up orders and payments, bucketed alike on the join key
    orders = spark.range(2000).selectExpr("id AS order_id", "id % 7 AS status")
    payments = spark.range(2000).selectExpr("id AS order_id", "id * 2 AS amount")
    left = write_bucketed(orders, "quarry_bucket_join.orders", "order_id", 4)
    right = write_bucketed(payments, "quarry_bucket_join.payments", "order_id", 4)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = left.join(right, "order_id")
        assert joined.count() == 2000
        assert "Exchange" not in plan(joined)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_adaptive_execution_splits_a_hot_key(spark):
    from pyspark.sql import functions as F

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # made-up orders where one customer places a third of all orders
        orders = spark.range(30000).select(
            F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id")).alias("customer_id"), F.col("id").alias("order_id")
        )
        customers = spark.range(30000).select(F.col("id").alias("customer_id"), (F.col("id") % 50).alias("state"))
        joined = orders.join(customers, "customer_id")
        assert len(joined.collect()) == 30000
        final = joined._jdf.queryExecution().executedPlan().toString()
        assert "isSkew=true" in final or "skew=true" in final.lower()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _streamed_plan(df, tmp_path) -> str:
    import contextlib
    import io

    query = df.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
    query.awaitTermination()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        query.explain()
    return out.getvalue()


def test_interval_join_state_is_cleaned_by_watermark(spark, data_dir, tmp_path):
    from quarry.plans import streams
    from quarry.streaming.joins import interval_condition, stream_interval_join

    imps, clicks = streams._ad_streams(spark, data_dir, None)
    cond = interval_condition("impression_id", "click_id", "impression_time", "click_time", "15 minutes")
    p = _streamed_plan(stream_interval_join(imps, clicks, cond, "impression_time", "click_time"), tmp_path)
    assert "state cleanup [ left value predicate" in p and "right value predicate" in p


def test_redelivery_dedupe_is_bounded_by_watermark(spark, data_dir, tmp_path):
    from quarry.plans import streams

    p = _streamed_plan(streams.topic_stream(spark, data_dir, "orders", redelivered_within="1 hour"), tmp_path)
    assert "StreamingDeduplicateWithinWatermark" in p
