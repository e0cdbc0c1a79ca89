"""Every job that has a SQL statement of its result is compared with that statement
run on DuckDB over the same tables, at two data sizes and on the odd-rows copy."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import quarry.plans
from tests.conftest import assert_same, duck, sf_dir


def _pairs():
    out = []
    for info in pkgutil.iter_modules(quarry.plans.__path__):
        mod = importlib.import_module(f"quarry.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if callable(getattr(mod, name, None)):
                    out.append((info.name, name))
    return sorted(out)


PAIRS = _pairs()


@pytest.fixture(scope="module")
def cons():
    return {f: duck(sf_dir(f)) for f in ("sf0.01", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", PAIRS)
def test_matches_sql(spark, cons, module, name, folder):
    mod = importlib.import_module(f"quarry.plans.{module}")
    df = getattr(mod, name)(spark, sf_dir(folder))
    assert_same(df, cons[folder], getattr(mod, name.upper() + "_SQL"))
