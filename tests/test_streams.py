"""Streaming behaviour on small made-up inputs: restarts, lateness, redelivery and
per-batch independence."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from quarry.plans import streams
from quarry.streaming.sinks import run


def _write_text(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_word_count_survives_restart(spark, tmp_path):
    # made-up phrase files arriving in two waves
    src = str(tmp_path / "in")
    sink, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _write_text(src, "a.txt", ["Spark spark", "", "  big  data "])
    _write_text(src, "b.txt", ["data"])
    first = {r.word: r.word_count for r in streams.stream_word_count(spark, src, sink, ck, max_files=1).collect()}
    assert first == {"Spark": 1, "spark": 1, "big": 1, "data": 2}
    _write_text(src, "c.txt", ["spark data"])
    second = {r.word: r.word_count for r in streams.stream_word_count(spark, src, sink, ck, max_files=1).collect()}
    assert second == {"Spark": 1, "spark": 2, "big": 1, "data": 3}


def test_batch_word_count_starts_afresh(spark, tmp_path):
    # made-up files; each micro-batch holds one file
    src = str(tmp_path / "in")
    _write_text(src, "one.txt", ["a a b"])
    _write_text(src, "two.txt", ["a"])
    rows = streams.stream_batch_word_count(spark, src, str(tmp_path / "out"), str(tmp_path / "ck")).collect()
    assert sorted((r.path, r.word, r.word_count) for r in rows) == [("one.txt", "a", 2), ("one.txt", "b", 1), ("two.txt", "a", 1)]


def _events(spark, folder, rows):
    df = spark.createDataFrame(rows, "ts string, amount int").select(F.to_timestamp("ts").alias("ts"), "amount")
    df.coalesce(1).write.mode("append").parquet(folder)


def test_dead_letter_parsing_drops_non_objects(spark):
    # made-up dead-letter texts, some malformed on purpose
    texts = [
        '{"timestamp":"2024-01-01 00:00:00.000","data":"x","error":"bad_date"}',
        '{"timestamp":"t","data":null,"error":"bad_price"}',
        '{"timestamp":"t","error":"bad_price"}',
        "[1, 2]",
        "not json",
        '{"timestamp":"t","data":"x","error":"e"} trailing',
    ]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    got = [tuple(r) for r in streams.parse_dead_letters(df).collect()]
    assert sorted(got, key=repr) == sorted(
        [("2024-01-01 00:00:00.000", "x", "bad_date"), ("t", None, "bad_price")], key=repr
    )


def test_topic_stream_counts_redelivered_records_once(spark, tmp_path):
    # made-up topic records; the second row is a redelivered copy of the first
    root = str(tmp_path / "data")
    rows = [
        (b"k", b"1,2024-01-01 00:00:00.0,5,COMPLETE", "orders", 0, 7, dt.datetime(2024, 1, 1)),
        (b"k", b"1,2024-01-01 00:00:00.0,5,COMPLETE", "orders", 0, 7, dt.datetime(2024, 1, 1)),
        (None, b"ACME,Jan 1 2024,1", "quotes", 0, 8, dt.datetime(2024, 1, 1)),
    ]
    os.makedirs(root)
    table = pa.table(
        {
            "key": pa.array([r[0] for r in rows], pa.binary()),
            "value": pa.array([r[1] for r in rows], pa.binary()),
            "topic": [r[2] for r in rows],
            "partition": pa.array([r[3] for r in rows], pa.int32()),
            "offset": pa.array([r[4] for r in rows], pa.int64()),
            "timestamp": pa.array([r[5] for r in rows], pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(table, f"{root}/order_messages.parquet")
    out = streams.stream_topic_ingest(spark, root, str(tmp_path / "sink"), str(tmp_path / "ck"))
    assert [(r.partition, r.offset, r.value) for r in out.collect()] == [(0, 7, "1,2024-01-01 00:00:00.0,5,COMPLETE")]
    again = streams.stream_topic_ingest(spark, root, str(tmp_path / "sink"), str(tmp_path / "ck"))
    assert again.count() == 1


def _order_json(folder, name, rows):
    import json

    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        for r in rows:
            fh.write(json.dumps(r) + "\n")


def test_filter_order_files_restart_writes_no_row_twice(spark, tmp_path):
    # made-up order files arriving in two waves, with a padded status and a repeat
    src, sink, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    row = {"order_id": 1, "order_date": "2024-01-01T10:00:00.123456Z", "order_customer_id": 5, "order_status": "COMPLETE", "amount": 3}
    _order_json(src, "a.json", [row, dict(row, order_id=2, order_status=" COMPLETE ")])
    _order_json(src, "b.json", [row])
    first = streams.stream_filter_order_files(spark, src, sink, ck, max_files=1)
    assert first.count() == 2
    assert first.collect()[0].order_date == dt.datetime(2024, 1, 1, 10, 0, 0, 123456)
    _order_json(src, "c.json", [dict(row, order_id=3)])
    again = streams.stream_filter_order_files(spark, src, sink, ck, max_files=1)
    assert sorted(r.order_id for r in again.collect()) == [1, 1, 3]
    count = streams.stream_running_order_count(spark, src, str(tmp_path / "cnt"), str(tmp_path / "cnt_ck"))
    assert count.collect()[0].complete_orders == 3


def test_topic_jobs_rerun_on_checkpoint_add_nothing(spark, tmp_path, data_dir):
    sink, ck = str(tmp_path / "dl"), str(tmp_path / "dl_ck")
    n = streams.quote_dead_letters(spark, data_dir, sink, ck).count()
    assert streams.quote_dead_letters(spark, data_dir, sink, ck).count() == n
    table = "quarry_stream_test.dead_letters"
    stored = streams.dead_letters_to_table(spark, data_dir, table, str(tmp_path / "t_ck"), letters=sink).count()
    assert stored == n
    again = streams.dead_letters_to_table(spark, data_dir, table, str(tmp_path / "t_ck"), letters=sink).count()
    assert again == n
    counts = {r.status: r.message_count for r in streams.stream_order_status_counts(spark, data_dir, str(tmp_path / "s"), str(tmp_path / "s_ck")).collect()}
    rerun = {r.status: r.message_count for r in streams.stream_order_status_counts(spark, data_dir, str(tmp_path / "s"), str(tmp_path / "s_ck")).collect()}
    assert counts == rerun


def test_order_amounts_over_arrival_files(spark, tmp_path):
    # made-up orders arriving in four files. The watermark moved by one batch is
    # applied from the batch after next, so the 10:05 row still counts and the 10:06
    # row, one batch later, is dropped.
    folder = str(tmp_path / "arrivals")
    batches = [
        [(1, "2024-01-01 10:00:00", 5), (2, "2024-01-01 10:20:00", 7)],
        [(3, "2024-01-01 11:00:00", 1)],
        [(4, "2024-01-01 10:05:00", 100)],
        [(5, "2024-01-01 10:06:00", 1000), (6, "2024-01-01 11:10:00", None)],
    ]
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "order_id long, t string, amount int").select(
            "order_id", F.to_timestamp("t").alias("order_date"), F.lit(1).cast("bigint").alias("order_customer_id"),
            F.lit("COMPLETE").alias("order_status"), "amount",
        )
        df.coalesce(1).write.parquet(f"{folder}/arrival={i}")
    late = streams.stream_watermarked_order_amount(spark, "", str(tmp_path / "w"), str(tmp_path / "w_ck"), arrivals=folder)
    got = {r.window_start.strftime("%H:%M"): (r.order_count, r.total_amount) for r in late.collect()}
    assert got == {"10:00": (2, 105), "10:15": (1, 7), "11:00": (2, 1)}


def _ad_tables(root, impressions, clicks):
    os.makedirs(root, exist_ok=True)
    utc = pa.timestamp("us", tz="UTC")
    pq.write_table(
        pa.table(
            {
                "impression_id": [i for i, _, _ in impressions],
                "impression_time": pa.array([t for _, t, _ in impressions], utc),
                "campaign_name": [c for _, _, c in impressions],
            }
        ),
        f"{root}/ad_impressions.parquet",
    )
    pq.write_table(
        pa.table({"click_id": [i for i, _ in clicks], "click_time": pa.array([t for _, t in clicks], utc)}),
        f"{root}/ad_clicks.parquet",
    )


def _closing(spark, folder):
    far = dt.datetime(2200, 1, 1)
    spark.createDataFrame([(streams.END_OF_STREAM, far, None)], "impression_id string, impression_time timestamp, campaign_name string").write.parquet(f"{folder}/impressions")
    spark.createDataFrame([(streams.END_OF_STREAM + "click", far)], "click_id string, click_time timestamp").write.parquet(f"{folder}/clicks")
    return folder


def test_click_attribution_interval_ends(spark, tmp_path):
    # made-up impressions and clicks: 15 minutes later matches, 16 minutes does not
    t0 = dt.datetime(2024, 5, 6, 10, 0)
    m = dt.timedelta(minutes=1)
    root = str(tmp_path / "ads")
    _ad_tables(
        root,
        [("a", t0, "c1"), ("b", t0, "c1"), ("c", t0 + 2 * m, None)],
        [("a", t0 + 15 * m), ("b", t0 + 16 * m), ("a", t0 + 3 * m), ("z", t0)],
    )
    closing = _closing(spark, str(tmp_path / "closing"))
    got = streams.stream_click_attribution(spark, root, str(tmp_path / "o"), str(tmp_path / "ck"), closing=closing)
    rows = sorted((r.impression_id, None if r.click_time is None else int((r.click_time - t0).total_seconds() // 60)) for r in got.collect())
    assert rows == [("a", 3), ("a", 15), ("b", None), ("c", None)]
    pairs = streams.stream_impression_click_join(spark, root, str(tmp_path / "p"), str(tmp_path / "p_ck"))
    assert sorted((r.impression_id, r.click_time.minute) for r in pairs.collect()) == [("a", 3), ("a", 15), ("b", 16)]


def test_card_enrichment_drops_unknown_cards(spark, tmp_path):
    # made-up cards: one transaction refers to no member
    root = str(tmp_path / "cards")
    os.makedirs(root)
    utc = pa.timestamp("us", tz="UTC")
    t = dt.datetime(2024, 3, 1, 12, 0)
    pq.write_table(
        pa.table({
            "card_id": pa.array([1, 1, 2, 9], pa.int64()), "amount": pa.array([10, 10, 5, 7], pa.int32()),
            "postcode": pa.array([None, 1, 2, 3], pa.int32()), "pos_id": pa.array([1, 1, 2, 3], pa.int64()),
            "transaction_dt": pa.array([t, t, t, t], utc),
        }),
        f"{root}/card_transactions.parquet",
    )
    pq.write_table(
        pa.table({
            "card_id": pa.array([1, 2], pa.int64()), "member_id": pa.array([100, 100], pa.int64()),
            "card_issue_date": pa.array([t, t], utc), "country": ["DE", "DE"], "state": [None, "BY"],
        }),
        f"{root}/card_members.parquet",
    )
    out = streams.stream_card_enrichment(spark, root, str(tmp_path / "o"), str(tmp_path / "ck"))
    assert sorted((r.card_id, r.member_id, r.amount) for r in out.collect()) == [(1, 100, 10), (1, 100, 10), (2, 100, 5)]
    assert streams.stream_card_enrichment(spark, root, str(tmp_path / "o"), str(tmp_path / "ck")).count() == 3
    spend = streams.stream_card_spend_by_state(spark, root, str(tmp_path / "s"), str(tmp_path / "s_ck"))
    assert sorted((r.state or "", r.tx_count, r.total_amount) for r in spend.collect()) == [("", 2, 20), ("BY", 1, 5)]


def test_sliding_order_amount_matches_brute_force(spark, tmp_path):
    # made-up orders in two arrival files, one with a null amount; nothing is late
    folder = str(tmp_path / "arrivals")
    batches = [
        [(1, "2024-01-01 10:00:00", 5), (2, "2024-01-01 10:07:30", 7), (3, "2024-01-01 10:14:59", None)],
        [(4, "2024-01-01 10:20:00", 1), (5, None, 9)],
    ]
    rows = []
    for i, chunk in enumerate(batches):
        rows += chunk
        df = spark.createDataFrame(chunk, "order_id long, t string, amount int").select(
            "order_id", F.to_timestamp("t").alias("order_date"), F.lit(1).cast("bigint").alias("order_customer_id"),
            F.lit("COMPLETE").alias("order_status"), "amount",
        )
        df.coalesce(1).write.parquet(f"{folder}/arrival={i}")
    got = {
        r.window_start: (r.order_count, r.total_amount)
        for r in streams.stream_sliding_order_amount(spark, "", str(tmp_path / "o"), str(tmp_path / "ck"), arrivals=folder).collect()
    }
    want: dict = {}
    for _, t, amount in rows:
        if t is None:
            continue
        ts = dt.datetime.fromisoformat(t)
        minute = ts.hour * 60 + ts.minute
        for start in range(minute - minute % 5 - 10, minute + 1, 5):
            if start <= minute < start + 15:
                key = ts.replace(hour=start // 60, minute=start % 60, second=0)
                n, s = want.get(key, (0, None))
                want[key] = (n + 1, s if amount is None else (s or 0) + amount)
    assert got == want


def test_word_count_of_an_empty_folder_is_empty(spark, tmp_path):
    src = tmp_path / "empty"
    src.mkdir()
    out = streams.stream_word_count(spark, str(src), str(tmp_path / "o"), str(tmp_path / "ck"))
    assert out.columns == ["word", "word_count"] and out.count() == 0


def test_spend_by_state_with_a_lateness_bound(spark, data_dir, tmp_path):
    unbounded = streams.stream_card_spend_by_state(spark, data_dir, str(tmp_path / "a"), str(tmp_path / "a_ck"))
    bounded = streams.stream_card_spend_by_state(spark, data_dir, str(tmp_path / "b"), str(tmp_path / "b_ck"), delay="2 hours")
    # read as one micro-batch, no transaction is behind the watermark
    assert sorted(map(tuple, bounded.collect()), key=repr) == sorted(map(tuple, unbounded.collect()), key=repr)


def test_topic_delivered_partition_by_partition_loses_nothing(spark, data_dir, tmp_path):
    topic = spark.read.parquet(f"{data_dir}/order_messages.parquet").where("topic = 'orders'")
    folder, sink, checkpoint = str(tmp_path / "order_messages.parquet"), str(tmp_path / "sink"), str(tmp_path / "ck")
    for partition in range(3, -1, -1):
        topic.where(F.col("partition") == partition).coalesce(1).write.mode("append").parquet(folder)
        copied = streams.stream_topic_ingest(spark, str(tmp_path), sink, checkpoint)
    assert copied.count() == copied.select("partition", "offset").distinct().count()
    assert copied.count() == topic.select("partition", "offset").distinct().count()
