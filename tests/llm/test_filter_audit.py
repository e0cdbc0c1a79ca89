"""Filter orders against a plain run of every order over every document."""

from __future__ import annotations

import collections
import re
from itertools import permutations

from pyspark.sql import functions as F

from quarry.llm import filter_audit


def failures(text, earlier):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    capitals = len(re.findall("[A-Z]", text))
    found = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * capitals > 10 * len(text)}
    return {name for name, fails in {**found, "D": bool(re.search("[#$%&*|]", text)), "E": earlier}.items() if fails}


def plain_audit(rows):
    counts, shapley = collections.defaultdict(lambda: [0] * 6), collections.Counter()
    for order in permutations("ABCDE"):
        for part, failed, good, toxic in rows:
            gone = False
            for step, name in enumerate(order, 1):
                fails, cell = name in failed, counts[part, "".join(order), step]
                removed = fails and not gone
                for place, value in enumerate([not fails and not gone, removed, fails and gone, failed == {name}, removed and good, removed and toxic]):
                    cell[place] += value
                shapley[part, name] += removed
                gone |= fails
    return {key: (*cell, shapley[key[0], key[1][key[2] - 1]]) for key, cell in counts.items()}


def test_all_orders_match_a_plain_run(spark, documents, texts):
    long_text = " ".join(f"word{i}" for i in range(300_000))
    texts = [*texts, "AB C# " * 60, " ".join(f"w{i}" for i in range(120)), " ".join(f"w{i}" for i in range(120)), long_text]
    languages = [None, "", "en", "de"]
    docs = [(i, text, languages[i % 4], 5) for i, text in enumerate(texts)]
    found = filter_audit.document_failures(spark.createDataFrame(docs, "doc_id long, text string, lang string, first int").repartition(3))
    labelled = found.withColumn("good", F.when(F.col("id") % 3 > 0, F.col("id") % 3 == 1)).withColumn("toxic", F.col("id") % 5 == 0)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(labelled, list("ABCDE")).collect()}
    known = [text or "" for text in texts]
    rows = [(languages[i % 4] or "", failures(text, text in known[:i]), i % 3 == 1, i % 5 == 0) for i, text in enumerate(known)]
    assert got == plain_audit(rows) and len(got) == 3 * 600


def test_repeated_rows_null_ids_and_empty_tables(spark, no_documents):
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "a", "x"), (None, "a", None), (3, None, "x"), (4, "", "x")]
    found = filter_audit.document_failures(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted((str(r["id"]), r["part"], r["E"]) for r in found.collect()) == [
        ("1", "x", False), ("1", "x", False), ("2", "x", True), ("3", "x", False), ("4", "x", True), ("None", "", False),
    ]
    empty = filter_audit.document_failures(no_documents, part_col="row").selectExpr("*", "true AS good", "true AS toxic")
    assert filter_audit.audit_filters(empty, list("ABCDE")).count() == 0
