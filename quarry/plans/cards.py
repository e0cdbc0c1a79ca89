"""Card transaction reports over ``card_transactions`` and ``card_members``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.joins import anti_join, broadcast_join
from quarry.operators.windows import with_carried_rows
from quarry.sources.tables import input_table

USUAL_TRANSACTIONS = 10


def card_spend_by_member(spark: SparkSession, root: str) -> DataFrame:
    """Total spend, transactions, cards used and first and last transaction time of
    each member over all their cards (unknown cards dropped).

    Transactions are aggregated per card before the join (a card making a large
    share of all transactions sends one partial row per task), so the join sees one
    row per card and the final aggregate one row per card of a member."""
    tx = input_table(spark, root, "card_transactions")
    members = input_table(spark, root, "card_members").select("card_id", "member_id")
    per_card = tx.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount").alias("total_amount"),
        F.min("transaction_dt").alias("first_tx"),
        F.max("transaction_dt").alias("last_tx"),
    )
    joined = broadcast_join(per_card, members, "card_id")
    return joined.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("cards"),
        F.sum("tx_count").cast("bigint").alias("tx_count"),
        F.sum("total_amount").cast("bigint").alias("total_amount"),
        F.min("first_tx").alias("first_tx"),
        F.max("last_tx").alias("last_tx"),
    )


CARD_SPEND_BY_MEMBER_SQL = """
SELECT m.member_id, count(DISTINCT t.card_id)::BIGINT AS cards, count(*)::BIGINT AS tx_count,
       sum(t.amount)::BIGINT AS total_amount, min(t.transaction_dt) AS first_tx, max(t.transaction_dt) AS last_tx
FROM card_transactions t JOIN card_members m ON t.card_id = m.card_id
GROUP BY m.member_id
"""


def unknown_card_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose card is missing from the member table, unchanged."""
    tx = input_table(spark, root, "card_transactions")
    members = input_table(spark, root, "card_members")
    return anti_join(tx, members, "card_id", "card_id")


UNKNOWN_CARD_TRANSACTIONS_SQL = """
SELECT * FROM card_transactions t WHERE NOT EXISTS (SELECT 1 FROM card_members m WHERE m.card_id = t.card_id)
"""


def unusual_card_transactions(spark: SparkSession, root: str, slice_rows: int = 100_000) -> DataFrame:
    """Transactions far above what their card usually spends: more than the mean of its ten
    transactions just before plus three times their standard deviation.

    Repeated rows are one transaction; a card's first ten are not judged. A card with more than
    ``slice_rows`` transactions is judged in several tasks."""
    order = ["transaction_dt", "pos_id", "amount", "postcode"]
    transactions = input_table(spark, root, "card_transactions").select("card_id", *order).distinct()
    rows = with_carried_rows(transactions, "card_id", "transaction_dt", order, USUAL_TRANSACTIONS, slice_rows)
    previous = Window.partitionBy("card_id", "slice").orderBy(*order).rowsBetween(-USUAL_TRANSACTIONS, -1)
    usual = F.avg("amount").over(previous).alias("usual_amount")
    judged = rows.select("*", usual, F.stddev_samp("amount").over(previous).alias("spread"), F.count(F.lit(1)).over(previous).alias("earlier"))
    judged = judged.where(~F.col("is_carried") & (F.col("earlier") == USUAL_TRANSACTIONS))
    flagged = judged.withColumn("limit_amount", F.col("usual_amount") + 3 * F.col("spread")).where("amount > limit_amount")
    return flagged.select("card_id", "transaction_dt", "pos_id", "amount", "postcode", "usual_amount", "limit_amount")


UNUSUAL_CARD_TRANSACTIONS_SQL = """
WITH t AS (SELECT DISTINCT * FROM card_transactions),
w AS (
  SELECT *, avg(amount) OVER p AS usual_amount, stddev_samp(amount) OVER p AS spread, count(*) OVER p AS earlier FROM t
  WINDOW p AS (PARTITION BY card_id ORDER BY transaction_dt NULLS FIRST, pos_id NULLS FIRST, amount NULLS FIRST, postcode NULLS FIRST
               ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT card_id, transaction_dt, pos_id, amount, postcode, usual_amount, usual_amount + 3 * spread AS limit_amount
FROM w WHERE earlier = 10 AND amount > usual_amount + 3 * spread
"""
