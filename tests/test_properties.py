"""Properties on generated inputs: word counts equal a plain count, salted counts
equal plain counts, validation splits cover the input, number rules match their
plain statement."""

from __future__ import annotations

import collections
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.parsing import cut_quantity, german_amount, number_and_unit
from quarry.operators.aggregates import salted_count, word_count
from quarry.operators.validation import validate_records
from quarry.plans.ingest import quote_checks

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

words = st.text(alphabet=st.sampled_from(list("aAbé \t,.")), max_size=12)


@SETTINGS
@given(st.lists(words, max_size=8))
def test_word_count_is_a_plain_count(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = {r.word: r.word_count for r in word_count(df, "value", lower=False).collect()}
    want = collections.Counter(t for x in lines for t in x.split(" ") if t)
    assert got == dict(want)


@SETTINGS
@given(st.lists(st.sampled_from(["a", "b", "c", None]), max_size=40), st.integers(min_value=1, max_value=9))
def test_salted_count_equals_plain_count(spark, keys, salts):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.n for r in salted_count(df, "k", salts, "n").collect()}
    assert got == dict(collections.Counter(keys))


quote_line = st.tuples(
    st.sampled_from(["ACME", "", "ZEN"]),
    st.sampled_from(["Jan 5 2023", "Feb 30 2023", "jan 5 2023", "2023-01-05", "Dec 31 2024", ""]),
    st.sampled_from(["1.5", "-2", "abc", "", "3.", "7.25"]),
    st.booleans(),
).map(lambda t: ",".join(t[:3]) if t[3] else ",".join(t[:2]))


@SETTINGS
@given(st.lists(quote_line, max_size=10))
def test_valid_and_rejected_cover_the_input(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_no long, value string")
    checks, typed = quote_checks()
    valid, rejected = validate_records(df, checks, typed, keep=["line_no"])
    v = {r.line_no for r in valid.collect()}
    r = {r.line_no for r in rejected.collect()}
    assert not v & r and v | r == set(range(len(lines)))


def plain_amount(text):
    if text is None:
        return None
    number = text.split(" ")[0]
    plain = number.replace(".", "").replace(",", ".")
    import re

    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", plain):
        return None
    value = decimal.Decimal(plain).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return value if abs(value) < decimal.Decimal("10000000") else None


def plain_quantity(text):
    if text is None:
        return None
    import re

    head = re.match(r"[^,.]*", text.split(" ")[0]).group(0)
    if not re.fullmatch(r"[+-]?[0-9]+", head):
        return None
    value = int(head)
    return value if -(2**31) <= value < 2**31 else None


amount_text = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("0123456789.,- EURST")), max_size=14),
)


@SETTINGS
@given(st.lists(amount_text, max_size=10))
def test_amount_and_quantity_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    number, unit = number_and_unit(F.col("t"))
    rows = df.select("i", "t", german_amount(number).alias("a"), cut_quantity(number).alias("q"), unit.alias("u")).collect()
    for r in rows:
        assert r.a == plain_amount(r.t), r.t
        assert r.q == plain_quantity(r.t), r.t
        parts = (r.t or "").split(" ")
        assert r.u == (parts[1] if r.t is not None and len(parts) > 1 else ("" if r.t is not None else ""))


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 50), st.integers(0, 5)), max_size=60),
    st.integers(min_value=1, max_value=4),
    st.integers(min_value=1, max_value=7),
)
def test_two_phase_top_k_equals_one_phase(spark, rows, k, buckets):
    from pyspark.sql import Window

    from quarry.operators.relational import top_k_per_group

    df = spark.createDataFrame([(g, i, v) for i, (g, _, v) in enumerate(rows)], "g string, id long, v long")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], "v", k, ties=["id"], buckets=buckets).select("g", "rank", "id").collect())
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("id"))
    want = sorted(tuple(r) for r in df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select("g", "rank", "id").collect())
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.one_of(st.none(), st.integers(0, 400))), max_size=40))
def test_chunked_lists_equal_plain_lists(spark, rows):
    from quarry.operators.aggregates import collect_by_key

    df = spark.createDataFrame(rows, "k long, d long")
    chunked = {r.k: (r.vals, r.n) for r in collect_by_key(df, "k", "d", "vals", "n", chunk=F.floor(F.col("d") / 37)).collect()}
    want = {}
    for k, d in rows:
        vals, n = want.get(k, ([], 0))
        want[k] = (sorted(vals + ([d] if d is not None else [])), n + (d is not None))
    assert chunked == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([1, 2, None]), st.integers(0, 9), st.sampled_from(["x", "y", None])), max_size=30))
def test_dedupe_keeps_the_lowest_order_row(spark, rows):
    from quarry.operators.relational import dedupe

    df = spark.createDataFrame(rows, "k long, o long, s string")
    got = {r.k: (r.o, r.s) for r in dedupe(df, ["k"], order_by=["o", "s"]).collect()}
    want = {}
    for k, o, s in rows:
        best = want.get(k)
        # nulls sort first in ascending order, as in Spark
        if best is None or (o, s is not None, s or "") < (best[0], best[1] is not None, best[1] or ""):
            want[k] = (o, s)
    assert got == want
