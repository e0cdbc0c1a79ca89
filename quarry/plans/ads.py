"""Ad campaign reports over ``ad_impressions`` and ``ad_clicks``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import input_table

ATTRIBUTION_WINDOW = "15 minutes"


def click_within(impressions: DataFrame, clicks: DataFrame, within: str = ATTRIBUTION_WINDOW) -> Column:
    """Same id, and the click in ``[impression_time, impression_time + within]``."""
    return (
        (impressions["impression_id"] == clicks["click_id"])
        & (clicks["click_time"] >= impressions["impression_time"])
        & (clicks["click_time"] <= impressions["impression_time"] + F.expr(f"INTERVAL {within}"))
    )


def campaign_click_through(spark: SparkSession, root: str, within: str = ATTRIBUTION_WINDOW) -> DataFrame:
    """Per campaign: distinct impressions, distinct impressions clicked within
    ``within``, and their ratio.

    Impressions are left-joined to their clicks on the id (shuffled by id, so a
    large campaign is spread over all tasks); the join's partitioning by id already
    serves the per-impression aggregate, and only one row per impression and task
    reaches the final per-campaign aggregate."""
    imps = input_table(spark, root, "ad_impressions").select("impression_id", "impression_time", "campaign_name")
    clicks = input_table(spark, root, "ad_clicks").select("click_id", "click_time")
    joined = imps.join(clicks, click_within(imps, clicks, within), "left")
    per_impression = joined.groupBy("campaign_name", "impression_id").agg(
        F.max(F.col("click_id").isNotNull()).alias("_clicked")
    )
    out = per_impression.groupBy("campaign_name").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_if(F.col("_clicked")).alias("clicked"),
    )
    return out.withColumn("ctr", F.col("clicked") / F.col("impressions"))


CAMPAIGN_CLICK_THROUGH_SQL = """
WITH c AS (
  SELECT DISTINCT i.campaign_name, i.impression_id FROM ad_impressions i JOIN ad_clicks k
    ON i.impression_id = k.click_id AND k.click_time BETWEEN i.impression_time AND i.impression_time + INTERVAL 15 MINUTE),
a AS (SELECT campaign_name, count(DISTINCT impression_id)::BIGINT AS impressions FROM ad_impressions GROUP BY 1),
b AS (SELECT campaign_name, count(*)::BIGINT AS clicked FROM c GROUP BY 1)
SELECT a.campaign_name, a.impressions, coalesce(b.clicked, 0)::BIGINT AS clicked,
       coalesce(b.clicked, 0) / a.impressions AS ctr
FROM a LEFT JOIN b ON a.campaign_name IS NOT DISTINCT FROM b.campaign_name
"""
