"""Small tables that the tests build, with odd rows among them."""

from __future__ import annotations

import random

import pytest

SENTENCES = ["The cat sat on the mat and looked at the dog.", "Page 3 of 10", "", "  \t ", "Über den Wolken, né à 7 h.", "x"]


@pytest.fixture
def texts():
    """Made-up texts: null, empty, blank, long, repeated, nearly repeated and mixed ones."""
    pick = random.Random(7)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "mé", "Tu") for b in ("ra", "si", "9", "ß", "na")]
    prose = lambda n: " ".join(pick.choice(vocabulary) for _ in range(n))
    base = prose(300)
    near = base.split(" ")
    near[150] = "changed"
    rows = [None, "", " \n\t", *SENTENCES, base, base, base + "\n", " ".join(near), prose(20) + " " + base[:400], "a" * 5000, prose(6000)]
    return rows + ["\n".join([prose(15), "All rights are reserved 2019", prose(9)]) for _ in range(15)]


@pytest.fixture
def documents(spark, texts):
    """The texts with ids, and a column whose name an operator could also use."""
    return spark.createDataFrame([(i, t, f"s{i % 3}") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(3)


@pytest.fixture
def no_documents(documents):
    return documents.limit(0)
