"""Record validation with reasons carried as data: no row ever fails the job, and
every input row lands in exactly one of the two outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """Reason of the first failing check, null when all pass. ``checks`` are
    ``(reason, passes)`` pairs in order; a null ``passes`` counts as failing."""
    out = F.lit(None).cast("string")
    for reason, ok in reversed(list(checks)):
        out = F.when(F.coalesce(ok, F.lit(False)), out).otherwise(F.lit(reason))
    return out


def with_errors(df: DataFrame, checks: Sequence[tuple[str, Column]], error: str = "error") -> DataFrame:
    """Add ``error``: the reason of the first failing check, or null."""
    return df.withColumn(error, first_failure(checks))


def split_valid(df: DataFrame, error: str = "error") -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)`` by whether ``error`` is null; together they are the input."""
    return df.where(F.col(error).isNull()), df.where(F.col(error).isNotNull())


def check_records(
    df: DataFrame,
    checks: Sequence[tuple[str, Column]],
    typed: dict[str, Column],
    keep: Sequence[str] = (),
    error: str = "error",
) -> DataFrame:
    """Every row checked in order and typed: the ``keep`` columns, the ``typed`` columns (null on
    rejected rows) and ``error`` (null on valid rows)."""
    checked = with_errors(df, checks, error)
    ok = F.col(error).isNull()
    return checked.select(
        *[F.col(c) for c in keep],
        *[F.when(ok, expr).alias(name) for name, expr in typed.items()],
        F.col(error),
    )


def validate_records(
    df: DataFrame,
    checks: Sequence[tuple[str, Column]],
    typed: dict[str, Column],
    keep: Sequence[str] = (),
    error: str = "error",
) -> tuple[DataFrame, DataFrame]:
    """Validate rows against ordered checks and type them: ``(valid, rejected)``, both with the
    columns of ``check_records``."""
    return split_valid(check_records(df, checks, typed, keep, error), error)
