"""Movie rating reports over ``movie_ratings`` and ``movies``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.aggregates import value_counts
from quarry.operators.joins import top_rated
from quarry.operators.windows import count_lower
from quarry.session import unique_name
from quarry.sources.sinks import save_table
from quarry.sources.tables import input_table


def top_rated_movies(spark: SparkSession, root: str, count_above: int = 100, min_avg: float = 4.0) -> DataFrame:
    """Titles of movies rated more than ``count_above`` times with a mean rating of at
    least ``min_avg``; the whole result, not a sample."""
    ratings = input_table(spark, root, "movie_ratings")
    movies = input_table(spark, root, "movies")
    return top_rated(ratings, movies, "movie_id", "rating", "title", count_above, min_avg)


TOP_RATED_MOVIES_SQL = """
WITH stats AS (
  SELECT movie_id, count(*) AS rating_count, avg(rating)::DOUBLE AS avg_rating
  FROM movie_ratings GROUP BY movie_id
  HAVING count(*) > 100 AND avg(rating) >= 4.0)
SELECT s.movie_id, m.title, s.rating_count::BIGINT AS rating_count, s.avg_rating
FROM stats s JOIN movies m ON s.movie_id = m.movie_id
"""


def rating_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many ratings carry each rating value."""
    return value_counts(input_table(spark, root, "movie_ratings"), "rating", "rating_count")


RATING_VALUE_COUNTS_SQL = """
SELECT rating, count(*)::BIGINT AS rating_count FROM movie_ratings GROUP BY rating
"""


def movie_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-movie rating count, mean and distinct raters, with the title where known.

    Aggregated first (partial aggregates absorb a movie that holds many ratings), then
    left-joined to the titles on a key that is unique on both sides."""
    ratings = input_table(spark, root, "movie_ratings")
    movies = input_table(spark, root, "movies").select("movie_id", "title")
    stats = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.avg("rating").alias("avg_rating"),
        F.count_distinct("user_id").alias("user_count"),
    )
    return stats.join(movies, "movie_id", "left").select("movie_id", "title", "rating_count", "avg_rating", "user_count")


MOVIE_RATING_STATS_SQL = """
SELECT r.movie_id, m.title, r.rating_count, r.avg_rating, r.user_count
FROM (SELECT movie_id, count(*)::BIGINT AS rating_count, avg(rating)::DOUBLE AS avg_rating,
             count(DISTINCT user_id)::BIGINT AS user_count
      FROM movie_ratings GROUP BY movie_id) r
LEFT JOIN movies m ON r.movie_id = m.movie_id
"""


def approx_median_rating(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median rating per movie with its exact rating count. The quantile
    sketch is merged across tasks, so its memory does not grow with a movie's ratings;
    rank error is at most 1 / ``accuracy`` of the movie's count (0.1% by default, well
    inside a 1% tolerance, with a tenth of the default sketch size per movie)."""
    ratings = input_table(spark, root, "movie_ratings")
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.percentile_approx("rating", 0.5, accuracy).cast("int").alias("median_rating"),
    )

# ---------------------------------------------------------------- predictions

TEST_FROM = "2023-01-01 00:00:00"
MOVIE_WEIGHT, USER_WEIGHT = 5.0, 10.0  # ratings at the general level that each movie and user starts with
RECOMMENDED = 10


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per user and movie: the newest, the highest of equally new ones."""
    newest = ratings.groupBy("user_id", "movie_id").agg(F.max(F.struct("rated_at", "rating")).alias("newest"))
    return newest.select("user_id", "movie_id", "newest.rating", "newest.rated_at")


def rating_offsets(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is learned from ``user_id, movie_id, rating``: the ``level`` of each movie (the general
    mean plus how much better or worse it is rated), and the ``lean`` of each user (how much above
    the movies' levels they rate). Few ratings count little."""
    general = ratings.agg(F.avg("rating")).scalar()
    movies = ratings.groupBy("movie_id").agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n"))
    movies = movies.select("movie_id", ((F.col("total") + MOVIE_WEIGHT * general) / (F.col("n") + MOVIE_WEIGHT)).alias("level"))
    users = ratings.join(movies, "movie_id").groupBy("user_id").agg(
        (F.sum(F.col("rating") - F.col("level")) / (F.count(F.lit(1)) + USER_WEIGHT)).alias("lean"), F.count(F.lit(1)).alias("learned_from")
    )
    return movies, users


def predict(pairs: DataFrame, movies: DataFrame, users: DataFrame, general: DataFrame) -> DataFrame:
    """Add ``predicted_rating`` (1 to 5) to pairs of ``user_id`` and ``movie_id``. An unknown movie is
    at the general mean (``general``, one value), an unknown user leans neither way."""
    known = pairs.join(movies, "movie_id", "left").join(users.select("user_id", "lean"), "user_id", "left")
    level = F.coalesce(F.col("level"), general.scalar(), F.lit(3.0))
    bounded = F.least(F.greatest(level + F.coalesce("lean", F.lit(0.0)), F.lit(1.0)), F.lit(5.0))
    return known.select(*pairs.columns, bounded.alias("predicted_rating"))


def recommend(rated: DataFrame, movies: DataFrame, users: DataFrame, k: int = RECOMMENDED) -> DataFrame:
    """The ``k`` movies with the highest prediction that each user hasn't rated: ``user_id, place,
    movie_id``.

    A user's order of movies is that of their levels, so among the first ``k`` and as many more
    as the user has rated there are ``k`` unseen ones; no other pair is looked at."""
    tied = Window.partitionBy("level").orderBy("movie_id")
    worse = movies.withColumn("minus", -F.col("level"))
    ranked = worse.join(count_lower(worse.select("minus"), "minus", "better"), "minus")
    ranked = ranked.select("movie_id", (F.col("better") + F.row_number().over(tied)).alias("position"))
    seen = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("seen"))
    wanted = users.join(seen, "user_id").select("user_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("seen") + k)).alias("position"))
    unseen = wanted.join(ranked, "position").join(rated.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("position"))
    return unseen.select("user_id", place.alias("place"), "movie_id").where(F.col("place") <= k)


def movie_rating_predictions(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Ratings from 2023 on with the prediction learned from earlier ones. The ten best unseen
    movies of every user with an earlier rating are saved as a table."""
    rated = current_ratings(input_table(spark, root, "movie_ratings"))
    start = F.unix_timestamp(F.lit(TEST_FROM).cast("timestamp"))
    learning = rated.where(F.col("rated_at") < start)
    movies, users = rating_offsets(learning)
    save_table(recommend(rated, movies, users), table or f"{unique_name('quarry')}.recommended_movies")
    tested = rated.where(F.col("rated_at") >= start).select("user_id", "movie_id", "rating")
    return predict(tested, movies, users, learning.agg(F.avg("rating")))
