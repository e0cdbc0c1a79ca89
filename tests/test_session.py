"""Session settings and the shared work folder."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from quarry.session import configure, scratch_path, unique_name, work_dir
from quarry.streaming.messaging import stream_filter_files
from quarry.streaming.sinks import run


def test_configure_sets_utc_and_adaptive_execution(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        configure(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_scratch_paths_are_unique_and_below_the_work_folder(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(work_dir(spark) + "/") and b.startswith(work_dir(spark) + "/")
    assert unique_name("db") != unique_name("db")


def test_stream_filter_files(spark, tmp_path):
    # made-up order files; only exact COMPLETE rows are copied
    src = tmp_path / "in"
    src.mkdir()
    rows = [{"order_id": 1, "order_status": "COMPLETE"}, {"order_id": 2, "order_status": "complete"}, {"order_id": 3}]
    (src / "a.json").write_text("".join(json.dumps(r) + "\n" for r in rows))
    dst, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run(stream_filter_files(spark, str(src), dst, ck, "order_id long, order_status string", F.col("order_status") == "COMPLETE"))
    assert [r.order_id for r in spark.read.schema("order_id long, order_status string").json(dst).collect()] == [1]
    assert os.path.isdir(os.path.join(dst, "_spark_metadata"))
