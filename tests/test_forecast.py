"""Demand forecasts: their error on the weeks ahead, and that nothing of those weeks is used."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from quarry.plans import retail
from quarry.sources.tables import input_table


def test_forecasts_beat_the_last_twelve_weeks_and_use_nothing_later(spark, data_dir, tmp_path):
    rows = retail.product_demand_forecast(spark, data_dir).collect()
    sales = input_table(spark, data_dir, "invoice_lines").where(retail.is_purchase())
    week = F.floor(F.datediff(F.to_date("invoice_date"), F.lit("2024-10-07").cast("date")) / 7)
    sold = {(r[0], r[1]): r[2] for r in sales.groupBy("stock_code", week).agg(F.sum("quantity")).collect()}
    ahead = defaultdict(list)
    for row in rows:
        ahead[row["stock_code"]].append(row)
    assert set(ahead) == {code for code, at in sold if at < 0}
    error = usual = 0.0
    for code, found in ahead.items():
        assert [r["demand"] for r in sorted(found, key=lambda r: r["week_start"])] == [sold.get((code, at), 0) for at in range(12)]
        level = sum(math.log1p(sold.get((code, at), 0)) for at in range(-12, 0)) / 12
        error += sum((math.log1p(r["demand"]) - math.log1p(r["forecast"])) ** 2 for r in found)
        usual += sum((math.log1p(r["demand"]) - level) ** 2 for r in found)
    assert error <= usual and all(0 <= r["forecast"] < math.inf for r in rows)

    later = F.col("invoice_date") >= "2024-10-07"
    changed = input_table(spark, data_dir, "invoice_lines").withColumn("quantity", F.when(later, 7).otherwise(F.col("quantity")))
    changed.write.parquet(f"{tmp_path}/invoice_lines.parquet")
    again = {(r["stock_code"], r["week_start"]): r["forecast"] for r in retail.product_demand_forecast(spark, str(tmp_path)).collect()}
    assert all(math.isclose(again[r["stock_code"], r["week_start"]], r["forecast"], rel_tol=1e-9) for r in rows)


def test_a_first_week_of_sales_is_enough(spark, tmp_path):
    row = ("1", "A", 3, "2024-10-01 10:00:00")
    lines = spark.createDataFrame([row], "invoice_no string, stock_code string, quantity int, day string")
    lines.withColumn("invoice_date", F.to_timestamp("day")).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    found = retail.product_demand_forecast(spark, str(tmp_path)).collect()
    assert len(found) == 12 and all(r["demand"] == 0 and 0 < r["forecast"] < 1 for r in found)
