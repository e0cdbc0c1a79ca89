"""Static checks on the library source: nothing is collected to the driver, no RDDs,
no local checkpoints, and no machine-local temporary folders."""

from __future__ import annotations

import pathlib
import re

import pytest

import quarry

SOURCES = sorted(pathlib.Path(quarry.__file__).parent.rglob("*.py"))
FORBIDDEN = {
    "collect to the driver": re.compile(r"\.collect\(\)|\.toPandas\(|\.toLocalIterator\("),
    "RDD use": re.compile(r"\.rdd\b|sparkContext\.parallelize"),
    "local checkpoint": re.compile(r"localCheckpoint"),
    "machine-local temporary folder": re.compile(r"tempfile|/tmp/"),
}


@pytest.mark.parametrize("path", SOURCES, ids=lambda p: str(p.relative_to(p.parents[1])))
def test_source_follows_the_rules(path):
    text = path.read_text()
    broken = [rule for rule, pattern in FORBIDDEN.items() if pattern.search(text)]
    assert not broken, broken
