"""CSV exchange, repeatable loads, phrase forms and rating predictions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from quarry.plans import customers, messages, ratings, search
from quarry.session import unique_name
from tests.conftest import spark_rows

# Made up for the test: text that CSV files often damage.
HARD = [None, "", " ", " a ", '"', '""', 'say "hi", ok', "a\nb", "a\r\nb", "\r", "\n", "\\", "\\N", "\\\\N", "N", "a\\", '\\"', "007", "é ß", ",", "#x", "null", "\t"]


def test_every_value_survives_the_csv_exchange(spark, tmp_path):
    rows = [(i, *(HARD[(i + k) % len(HARD)] for k in range(6)), "01234") for i in range(len(HARD))]
    spark.createDataFrame(rows, customers.CUSTOMER_DDL).repartition(3).write.parquet(f"{tmp_path}/shop_customers.parquet")
    found = customers.customers_csv_exchange(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted(map(tuple, found.collect())) == rows
    types = [tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/types").collect()]
    assert types == [("customer_id", "bigint", "int"), ("zipcode", "string", "int")]
    assert spark.read.text(f"{tmp_path}/out/csv").where("value LIKE '\"customer_id\",%'").count() == spark.read.text(f"{tmp_path}/out/csv").select("_metadata.file_path").distinct().count()


def test_a_second_load_replaces_the_rows(spark, data_dir):
    database = unique_name("quarry")
    first = spark_rows(messages.orders_warehouse_load(spark, data_dir, database))
    assert spark_rows(messages.orders_warehouse_load(spark, data_dir, database)) == first
    quarantine = spark.table(f"{database}.checked_messages").where("rejected")
    assert quarantine.count() > 0 and quarantine.where("partition IS NULL OR `offset` IS NULL OR error IS NULL").count() == 0
    assert spark.catalog.listColumns(f"{database}.orders")[-1].isPartition


def test_phrases_are_counted_by_their_common_form(spark, tmp_path):
    lines = [" Café  NAÏVE", "cafe naive", "cafe naive", "CAFÉ naive\t", "smørrebrød", "smorrebrod", " ", "", "　", "한국"]
    spark.createDataFrame([("search/a.txt", i, v) for i, v in enumerate(lines)], "path string, line_no long, value string").write.parquet(f"{tmp_path}/landed_lines.parquet")
    got = {r["phrase"]: (r["searches"], r["spellings"]) for r in search.search_phrase_counts(spark, str(tmp_path)).collect()}
    assert got == {"cafe naive": (4, 3), "smørrebrød": (1, 1), "smorrebrod": (1, 1), unicodedata.normalize("NFC", "한국"): (1, 1)}
    assert spark.sql("SELECT common_form(' É ')").first()[0] == "e"
    assert "common_form" in [f.name for f in spark.catalog.listFunctions(pattern="common_form")]


def test_predictions_are_close_and_ignore_later_ratings(spark, data_dir, tmp_path):
    table = f"{unique_name('quarry')}.recommended"
    found = ratings.movie_rating_predictions(spark, data_dir, table).cache()
    rated = ratings.current_ratings(spark.read.parquet(f"{data_dir}/movie_ratings.parquet"))
    learning = rated.where("rated_at < 1672531200")
    means, general = learning.groupBy("movie_id").agg(F.avg("rating").alias("mean")), learning.agg(F.avg("rating")).first()[0]
    plain = found.join(means, "movie_id", "left").withColumn("mean", F.coalesce("mean", F.lit(general)))
    own, by_mean, odd = plain.agg(
        F.avg(F.pow(F.col("rating") - F.col("predicted_rating"), 2)), F.avg(F.pow(F.col("rating") - F.col("mean"), 2)), F.count_if(~F.coalesce(F.col("predicted_rating").between(1, 5), F.lit(False)))
    ).first()
    assert own <= 1.05 * by_mean and odd == 0 and found.count() == rated.where("rated_at >= 1672531200").count()

    movies, users = ratings.rating_offsets(learning)
    level = {r["movie_id"]: r["level"] for r in movies.collect()}
    seen = {r["user_id"]: set(r["m"]) for r in rated.groupBy("user_id").agg(F.collect_set("movie_id").alias("m")).collect()}
    best, got = sorted(level, key=lambda m: (-level[m], m)), {}
    for r in spark.table(table).orderBy("user_id", "place").collect():
        got.setdefault(r["user_id"], []).append(r["movie_id"])
    assert got == {r["user_id"]: [m for m in best if m not in seen[r["user_id"]]][:10] for r in users.collect()}

    changed = spark.read.parquet(f"{data_dir}/movie_ratings.parquet").withColumn("rating", F.when(F.col("rated_at") >= 1672531200, F.lit(1)).otherwise(F.col("rating")))
    changed.write.parquet(f"{tmp_path}/movie_ratings.parquet")
    again = ratings.movie_rating_predictions(spark, str(tmp_path)).select("user_id", "movie_id", F.round("predicted_rating", 9).alias("p"))
    assert again.exceptAll(found.select("user_id", "movie_id", F.round("predicted_rating", 9))).count() == 0
