"""Reports over landed text files: search phrases (word counts, top words, tokens,
blank lines), application log levels and campaign keyword spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import DECIMAL_PATTERN, field, split_fields
from quarry.functions.text import common_form, explode_tokens
from quarry.functions.udf import register_function
from quarry.operators.aggregates import blank_line_count as count_blank_lines
from quarry.operators.aggregates import keyword_spend, level_counts, word_count
from quarry.operators.relational import top_k
from quarry.sources.tables import landed_files

SEARCH = "search/"


def search_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of every lower-cased word of the search phrase files."""
    return word_count(landed_files(spark, root, SEARCH), "value", lower=True)


# Words of the search phrases, as DuckDB states them.
_WORDS_SQL = """
WITH words AS (
  SELECT unnest(string_split({text}, ' ')) AS word
  FROM landed_lines WHERE starts_with(path, 'search/'))
"""

SEARCH_WORD_COUNT_SQL = _WORDS_SQL.format(text="lower(value)") + """
SELECT word, count(*)::BIGINT AS word_count FROM words WHERE word <> '' GROUP BY word
"""


def top_search_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent lower-cased words, ties by word, ranked 1 to k."""
    counts = search_word_count(spark, root)
    return top_k(counts, "word_count", k=k, ties=["word"], rank="rank")


TOP_SEARCH_WORDS_SQL = _WORDS_SQL.format(text="lower(value)") + """
SELECT (row_number() OVER (ORDER BY word_count DESC, word))::INTEGER AS rank, word, word_count
FROM (SELECT word, count(*)::BIGINT AS word_count FROM words WHERE word <> '' GROUP BY word)
QUALIFY rank <= 10
"""


def word_count_case_sensitive(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of every word of the search phrase files, case kept."""
    return word_count(landed_files(spark, root, SEARCH), "value", lower=False)


WORD_COUNT_CASE_SENSITIVE_SQL = _WORDS_SQL.format(text="value") + """
SELECT word, count(*)::BIGINT AS word_count FROM words WHERE word <> '' GROUP BY word
"""


def phrase_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per word occurrence with its line and 1-based position among the
    line's kept tokens."""
    lines = landed_files(spark, root, SEARCH).select("path", "line_no", "value")
    return explode_tokens(lines, "value", out="token", position="position").select("path", "line_no", "position", "token")


PHRASE_TOKENS_SQL = """
SELECT path, line_no, (row_number() OVER (PARTITION BY path, line_no ORDER BY i))::INTEGER AS position, token
FROM (SELECT path, line_no, unnest(string_split(value, ' ')) AS token,
             unnest(range(1, len(string_split(value, ' ')) + 1)) AS i
      FROM landed_lines WHERE starts_with(path, 'search/'))
WHERE token <> ''
"""


def blank_line_count(spark: SparkSession, root: str) -> DataFrame:
    """Empty lines of the search phrase files, and all lines read."""
    return count_blank_lines(landed_files(spark, root, SEARCH))


BLANK_LINE_COUNT_SQL = """
SELECT count(*) FILTER (WHERE value = '')::BIGINT AS blank_lines, count(*)::BIGINT AS total_lines
FROM landed_lines WHERE starts_with(path, 'search/')
"""


def log_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Application log lines by the text before the first colon (case kept)."""
    return level_counts(landed_files(spark, root, "logs/"), "value", ":", "level", "line_count")


LOG_LEVEL_COUNTS_SQL = """
SELECT split_part(value, ':', 1) AS level, count(*)::BIGINT AS line_count
FROM landed_lines WHERE starts_with(path, 'logs/') GROUP BY 1
"""


def keyword_report(spark: SparkSession, root: str) -> DataFrame:
    """Campaign report lines with at least 11 fields and a decimal cost: ``phrase``
    (field 0) and ``cost`` (field 10, decimal)."""
    lines = landed_files(spark, root, "campaign/keyword_report")
    parts = split_fields("value", ",")
    cost_text = field(parts, 10)
    rows = lines.select(
        field(parts, 0).alias("phrase"),
        F.when(cost_text.rlike(DECIMAL_PATTERN), cost_text.try_cast("decimal(18,2)")).alias("cost"),
    )
    return rows.where(F.col("cost").isNotNull())


def keyword_spend_top(spark: SparkSession, root: str, k: int = 17) -> DataFrame:
    """The ``k`` search words with the highest total campaign cost, stop words
    excluded; each word occurrence is credited its line's whole cost."""
    report = keyword_report(spark, root)
    stop = landed_files(spark, root, "campaign/stop_words.txt").where(F.col("path") == "campaign/stop_words.txt")
    return keyword_spend(report, "phrase", "cost", stop.select("value"), k=k).select("rank", "word", "total_cost")


KEYWORD_SPEND_TOP_SQL = r"""
WITH report AS (
  SELECT string_split(value, ',') AS f FROM landed_lines WHERE starts_with(path, 'campaign/keyword_report')),
costed AS (
  SELECT f[1] AS phrase, f[11]::DECIMAL(18,2) AS cost FROM report
  WHERE len(f) >= 11 AND regexp_full_match(f[11], '[+-]?[0-9]+(\.[0-9]+)?')),
words AS (SELECT unnest(string_split(lower(phrase), ' ')) AS word, cost FROM costed),
stop AS (SELECT DISTINCT value FROM landed_lines WHERE path = 'campaign/stop_words.txt'),
totals AS (
  SELECT word, sum(cost)::DECIMAL(18,2) AS total_cost FROM words
  WHERE word <> '' AND word NOT IN (SELECT value FROM stop) GROUP BY word)
SELECT (row_number() OVER (ORDER BY total_cost DESC, word))::INTEGER AS rank, word, total_cost
FROM totals QUALIFY rank <= 17
"""


def search_phrase_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each search phrase was entered, whatever its case, accents and spacing, and in how
    many spellings.

    The user function ``common_form`` is registered with the session, so SQL can call it by
    name. Equal lines are counted first, so it runs once per spelling."""
    form = register_function(spark, "common_form", common_form, "string")
    spellings = landed_files(spark, root, SEARCH).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    phrases = spellings.select(form("value").alias("phrase"), "n").where("phrase <> ''")
    return phrases.groupBy("phrase").agg(F.sum("n").alias("searches"), F.count(F.lit(1)).alias("spellings"))
