"""Server log reports over ``server_logs`` (``level``, ``datetime`` text columns)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.temporal import loose_datetime
from quarry.operators.aggregates import MONTH_NAMES, monthly_counts, pivot_counts, salted_count
from quarry.operators.joins import lookup
from quarry.sources.tables import input_table


def usable_logs(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a level and a valid ``yyyy-M-d H:m:s`` time, parsed as UTC into
    ``ts``; other rows are skipped."""
    logs = input_table(spark, root, "server_logs")
    parsed = logs.select("level", loose_datetime("datetime").alias("ts"))
    return parsed.where(F.col("level").isNotNull() & F.col("ts").isNotNull())


# Shared DuckDB form of the usable rows: strict parse after a shape check.
_USABLE_LOGS_SQL = r"""
WITH usable AS (
  SELECT level, month(ts) AS month_num
  FROM (SELECT level,
               CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                    THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS ts
        FROM server_logs)
  WHERE level IS NOT NULL AND ts IS NOT NULL)
"""


def log_monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per level and calendar month (years merged), ordered by month, then level."""
    out = monthly_counts(usable_logs(spark, root), "level", "ts", "log_count")
    return out.orderBy("month_num", "level")


LOG_MONTHLY_COUNTS_SQL = _USABLE_LOGS_SQL + """
SELECT level, month_num::INTEGER AS month_num, monthname(make_date(2000, month_num, 1)) AS month_name,
       count(*)::BIGINT AS log_count
FROM usable GROUP BY level, month_num
"""


def log_month_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Level-by-month crosstab with all twelve month columns (given values, so no
    discovery job); an empty cell is null."""
    logs = usable_logs(spark, root).select("level", F.month("ts").alias("month_num"))
    return pivot_counts(logs, "level", "month_num", values=list(range(1, 13)), names=MONTH_NAMES)


LOG_MONTH_PIVOT_SQL = _USABLE_LOGS_SQL + ",\ncounts AS (SELECT level, month_num, count(*)::BIGINT AS n FROM usable GROUP BY 1, 2)\nSELECT level,\n" + ",\n".join(
    f"       max(n) FILTER (WHERE month_num = {i + 1}) AS {name}" for i, name in enumerate(MONTH_NAMES)
) + "\nFROM counts GROUP BY level\n"


def salted_level_count(spark: SparkSession, root: str, salts: int = 17) -> DataFrame:
    """Rows per level (null is one group), counted in two steps over ``salts``
    buckets so the hottest levels are spread over many tasks."""
    logs = input_table(spark, root, "server_logs")
    return salted_count(logs, "level", salts, "log_count")


SALTED_LEVEL_COUNT_SQL = """
SELECT level, count(*)::BIGINT AS log_count FROM server_logs GROUP BY level
"""

# Level codes attached by level_code_lookup.
LEVEL_CODES = {"ERROR": 0, "WARN": 1}


def level_code_lookup(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """ERROR and WARN rows with their numeric code from a small map (exact match).
    ``strict=True`` fails the job on any level outside the map instead."""
    logs = input_table(spark, root, "server_logs").select("level", "datetime")
    return lookup(logs, LEVEL_CODES, "level", "level_code", strict=strict)


LEVEL_CODE_LOOKUP_SQL = """
SELECT level, datetime, CASE level WHEN 'ERROR' THEN 0 WHEN 'WARN' THEN 1 END::INTEGER AS level_code
FROM server_logs WHERE level IN ('ERROR', 'WARN')
"""
