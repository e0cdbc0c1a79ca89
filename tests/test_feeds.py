"""Feeds in numbered deliveries: late rows, restarts, and state that shrinks again."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from quarry.plans import feeds, streams
from quarry.streaming import deliveries

DAY = dt.datetime(2024, 6, 12, tzinfo=dt.timezone.utc)


def at(clock):
    hours, minutes = map(int, clock.split(":"))
    return DAY + dt.timedelta(hours=hours, minutes=minutes)


@pytest.fixture
def ad_folder(spark, tmp_path):
    """Three deliveries; in the third, one impression and one click are too late, and one of
    each is just in time (the watermark then stands at 11:30)."""
    shown = [("a", "10:00", 1), ("b", "10:50", 1), ("c", "12:00", 2), ("d", "11:31", 3), ("e", "11:30", 3), ("f", "13:00", 3)]
    clicked = [("a", "10:05", 1), ("b", "11:05", 2), ("c", "12:01", 2), ("d", "11:40", 3), ("e", "11:35", 3), ("c", "11:29", 3), ("f", "13:16", 3)]
    spark.createDataFrame([(i, at(t), None, n) for i, t, n in shown], "impression_id string, impression_time timestamp, campaign_name string, delivery_no long").write.parquet(
        f"{tmp_path}/impression_deliveries.parquet"
    )
    spark.createDataFrame([(i, at(t), n) for i, t, n in clicked], "click_id string, click_time timestamp, delivery_no long").write.parquet(
        f"{tmp_path}/click_deliveries.parquet"
    )
    return str(tmp_path)


def test_late_rows_are_counted_in_their_delivery_also_after_a_restart(spark, ad_folder, monkeypatch):
    dropped = []
    finish = deliveries.run

    def run(query):
        finish(query)
        dropped.append(sum(op.numRowsDroppedByWatermark for p in query.recentProgress for op in p.stateOperators))
        return query

    monkeypatch.setattr(deliveries, "run", run)
    base = f"{ad_folder}/run"
    first = feeds.stream_join_late_rows(spark, ad_folder, base, until=2)
    assert sorted(map(tuple, first.collect())) == [(1, 0), (2, 0)]
    again = feeds.stream_join_late_rows(spark, ad_folder, base)
    assert sorted(map(tuple, again.collect())) == [(1, 0), (2, 0), (3, 2)]
    assert sum(dropped) == 2  # what the join itself reports
    pairs = feeds.stream_impression_click_join_bounded(spark, ad_folder, base)
    assert sorted(r["impression_id"] for r in pairs.collect()) == ["a", "b", "c", "d"]


def test_a_run_stopped_after_a_delivery_goes_on(spark, ad_folder, monkeypatch):
    finish, base = deliveries.run, f"{ad_folder}/run"

    def stop(query):
        finish(query)
        raise RuntimeError("stopped")

    monkeypatch.setattr(deliveries, "run", stop)
    for _ in range(2):
        with pytest.raises(RuntimeError):
            feeds.stream_impression_click_join_bounded(spark, ad_folder, base)
    monkeypatch.setattr(deliveries, "run", finish)
    pairs = feeds.stream_impression_click_join_bounded(spark, ad_folder, base)
    assert sorted(r["impression_id"] for r in pairs.collect()) == ["a", "b", "c", "d"]


def test_join_state_shrinks_once_rows_can_no_longer_match(spark, ad_folder, monkeypatch):
    held, finish = [], deliveries.run

    def run(query):
        finish(query)
        held.append([op.numRowsTotal for p in query.recentProgress for op in p.stateOperators][-1])
        return query

    monkeypatch.setattr(deliveries, "run", run)
    feeds.stream_impression_click_join_bounded(spark, ad_folder, f"{ad_folder}/run").count()
    assert len(held) == 3 and held[1] < 6 and held[2] < 7  # of 6 and 11 rows that were not late


def test_join_state_is_one_store_for_each_of_few_partitions(spark, ad_folder, monkeypatch):
    stores, finish = [], deliveries.run

    def run(query):
        finish(query)
        stores.extend((op.numShufflePartitions, op.numStateStoreInstances) for p in query.recentProgress for op in p.stateOperators)
        return query

    monkeypatch.setattr(deliveries, "run", run)
    few = 2 * spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", few + 5)
    try:
        feeds.stream_join_late_rows(spark, ad_folder, f"{ad_folder}/run", until=1)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(few + 5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert set(stores) == {(few, few)}


def test_closed_windows_leave_the_state_and_restarts_change_nothing(spark, tmp_path, monkeypatch):
    rows = [(1, "10:10", 5, 1), (1, "10:20", 7, 1), (9, "12:30", 1, 1), (1, "10:40", 11, 2), (2, "13:00", 2, 2), (2, "10:59", 3, 3), (2, "11:00", 4, 3)]
    spark.createDataFrame([(c, at(t), a, n) for c, t, a, n in rows], "card_id long, transaction_dt timestamp, amount int, delivery_no long").write.parquet(f"{tmp_path}/card_deliveries.parquet")
    spark.createDataFrame([(1, "TX"), (2, None)], "card_id long, state string").write.parquet(f"{tmp_path}/card_members.parquet")
    expected = [("10", "TX", 3, 23), ("11", "None", 1, 4), ("13", "None", 1, 2)]  # card 9 is unknown; 10:59 comes after its window closed
    for stops in ([None], [1, 2, None]):
        base = f"{tmp_path}/run{len(stops)}"
        for until in stops:
            found = feeds.stream_card_spend_by_state_bounded(spark, str(tmp_path), base, until)
        got = sorted((r["h"], str(r["state"]), r["tx_count"], r["total_amount"]) for r in found.selectExpr("date_format(window_start, 'HH') AS h", "*").collect())
        assert got == expected
    late = deliveries.read_ledger(spark, f"{base}/late").where("dropped_rows > 0").collect()
    assert [(r["delivery_no"], r["dropped_rows"]) for r in late] == [(3, 1)]


@pytest.mark.parametrize("job", [streams.stream_impression_click_join, streams.stream_click_attribution])
def test_joins_of_whole_tables_count_their_late_rows(spark, tmp_path, job):
    def arrive(shown, clicked):
        spark.createDataFrame([(i, at(t), None) for i, t in shown], "impression_id string, impression_time timestamp, campaign_name string").write.mode("append").parquet(
            f"{tmp_path}/ad_impressions.parquet"
        )
        spark.createDataFrame([(i, at(t)) for i, t in clicked], "click_id string, click_time timestamp").write.mode("append").parquet(f"{tmp_path}/ad_clicks.parquet")
        job(spark, str(tmp_path), sink, f"{tmp_path}/checkpoint").count()
        return spark.read.parquet(streams.dropped_folder(sink)).agg(F.sum("dropped_rows")).first()[0]

    sink = f"{tmp_path}/out"
    assert arrive([("a", "10:00"), ("b", "12:00")], [("a", "10:01"), ("b", "12:01")]) == 0
    assert arrive([("x", "12:00")], [("x", "12:01")]) == 0  # without a time bound, Spark drops late rows one batch later
    assert arrive([("c", "11:00"), ("d", "12:10")], [("c", "11:01"), ("a", "11:30"), ("d", "12:11")]) == 3


def test_current_orders_follow_deliveries_not_dates(spark, tmp_path):
    rows = [
        (1, at("10:00"), 5, "PENDING", 10, 1), (2, at("10:00"), 5, "CLOSED", 20, 1), (2, at("10:00"), 6, "CLOSED", 1, 1),
        (1, at("09:00"), None, None, None, 2), (3, None, 7, "B", 1, 2), (3, None, 7, "C", 1, 2), (3, None, 9, None, 9, 2),
        (2, at("08:00"), 5, "CLOSED", 20, 3),
    ]
    schema = "order_id long, order_date timestamp, order_customer_id long, order_status string, amount int, delivery_no long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/order_deliveries.parquet")
    current = lambda until: sorted((r[0], r[2], r[3], r[5]) for r in feeds.stream_current_orders(spark, str(tmp_path), f"{tmp_path}/run", until).collect())
    assert current(2) == [(1, None, None, 2), (2, 6, "CLOSED", 1), (3, 7, "C", 2)]
    for _ in range(2):  # the second run finds nothing new
        assert current(None) == [(1, None, None, 2), (2, 5, "CLOSED", 3), (3, 7, "C", 2)]
