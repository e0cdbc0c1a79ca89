"""Time conversions: epochs, month names, windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.parsing import as_col, strict_date, strict_timestamp

# 'yyyy-M-d H:m:s' with one- or two-digit month, day, hour, minute and second.
LOOSE_DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"


def loose_datetime(text: Column | str) -> Column:
    """Parse ``yyyy-M-d H:m:s`` text (padded or not) strictly; null when invalid."""
    return strict_timestamp(text, "yyyy-M-d H:m:s", LOOSE_DATETIME_SHAPE)


def add_epochs(df: DataFrame, ts: str, seconds: str = "epoch_seconds", millis: str = "epoch_millis") -> DataFrame:
    """Add whole epoch seconds and milliseconds of a timestamp (fraction dropped).
    A date column gives its UTC midnight."""
    t = F.col(ts).cast("timestamp")
    return df.withColumns({seconds: F.unix_seconds(t), millis: F.unix_millis(t)})


def day_epoch(ts: Column | str) -> Column:
    """Epoch seconds of the UTC midnight of a timestamp's date."""
    return F.unix_seconds(F.to_date(as_col(ts)).cast("timestamp"))


def add_month(df: DataFrame, ts: str, number: str = "month_num", name: str = "month_name") -> DataFrame:
    """Add the month number (1-12) and English month name of a timestamp, or of
    timestamp text ``yyyy-M-d H:m:s`` / ``yyyy-M-d`` (padded or not; invalid text
    gives nulls)."""
    t = F.col(ts)
    if dict(df.dtypes)[ts] == "string":
        t = F.coalesce(loose_datetime(t), F.to_timestamp(strict_date(t, "yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")))
    return df.withColumns({number: F.month(t), name: F.date_format(t, "MMMM")})


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp or date (UTC calendar)."""
    return F.trunc(F.to_date(as_col(ts)), "month")


def week_start(ts: Column | str) -> Column:
    """Monday of the week holding a timestamp or date (UTC calendar)."""
    return F.date_trunc("week", F.to_date(as_col(ts)).cast("timestamp")).cast("date")


def flatten_window(df: DataFrame, window: str = "window") -> DataFrame:
    """Replace a ``window`` struct by ``window_start`` and ``window_end`` columns."""
    rest = [c for c in df.columns if c != window]
    return df.select(
        F.col(f"{window}.start").alias("window_start"),
        F.col(f"{window}.end").alias("window_end"),
        *rest,
    )
