"""The command-line runner resolves jobs by module and name and writes results."""

from __future__ import annotations

import pytest

from quarry.__main__ import main, resolve
from quarry.plans import ratings


def test_resolve_names_a_job():
    assert resolve("ratings.top_rated_movies") is ratings.top_rated_movies
    with pytest.raises(SystemExit):
        resolve("top_rated_movies")
    with pytest.raises(SystemExit):
        resolve("ratings.no_such_job")


def test_main_writes_the_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "out")
    main(["ratings.rating_value_counts", data_dir, out])
    assert spark.read.parquet(out).count() == 5
