"""Ranks and trailing windows that are cut into slices, against plain ones."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.windows import count_lower
from quarry.plans import cards


@pytest.mark.parametrize("slices", [2, 7, 200])
def test_rows_with_lower_values_are_counted_with_ties(spark, slices):
    pick = random.Random(slices)
    values = [pick.choice([1, 1, pick.randint(-50, 50), pick.randint(0, 10**12)]) for _ in range(500)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(4)
    known = [v for v in values if v is not None]
    got = {r["v"]: (r["lower"], r["rows"]) for r in count_lower(df, "v", "lower", slices).collect()}
    assert got == {v: (sum(w < v for w in known), len(known)) for v in known}


@pytest.mark.parametrize("slice_rows", [1, 3, 25, 100_000])
def test_slices_of_a_busy_card_change_nothing(spark, tmp_path, slice_rows):
    pick = random.Random(5)
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for card, count in ((1, 300), (2, 11), (3, 10), (4, 1)):  # bursts, long pauses and equal times
        clock = 0
        for _ in range(count):
            clock += pick.choice([0, 0, 1, 60, 90_000])
            rows.append((card, pick.choice([5, 6, 7, 8, 900]), pick.choice([None, 1000]), pick.randint(1, 3), start + dt.timedelta(seconds=clock)))
    df = spark.createDataFrame(rows + rows[:40], "card_id long, amount int, postcode int, pos_id long, transaction_dt timestamp")
    df.write.parquet(f"{tmp_path}/card_transactions.parquet")
    low = lambda value: (value is not None, value or 0)
    expected = set()
    for card in (1, 2, 3, 4):
        own = sorted({r for r in rows if r[0] == card}, key=lambda r: (r[4], r[3], r[1], low(r[2])))
        for i in range(10, len(own)):
            before = [r[1] for r in own[i - 10 : i]]
            mean = sum(before) / 10
            if own[i][1] > mean + 3 * (sum((b - mean) ** 2 for b in before) / 9) ** 0.5:
                expected.add((card, own[i][4].timestamp(), own[i][3], own[i][1], own[i][2]))
    found = cards.unusual_card_transactions(spark, str(tmp_path), slice_rows)
    columns = ["card_id", F.col("transaction_dt").cast("double"), "pos_id", "amount", "postcode"]
    assert sorted(map(tuple, found.select(*columns).collect()), key=str) == sorted(expected, key=str) and expected
