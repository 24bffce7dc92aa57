"""Rating-log jobs over ``ratings`` and ``movies``: snapshots, timelines,
summaries, point reads, catalogue pages, layouts and the item-based
recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import utc_date_from_seconds
from quarry.operators import recommend as rec
from quarry.operators.joins import broadcast_if_small
from quarry.operators.ordering import latest_per_key, page_rows as _page, sort_within_partitions as _swp
from quarry.session import read_table, run_dir
from quarry.sources.files import convert_to_avro as _to_avro, read_avro, read_delimited, write_delimited

# Target record schema for the Avro rewrite: fields match the source by position.
RATING_AVRO_SCHEMA = """{"type": "record", "name": "Rating", "fields": [
  {"name": "user", "type": "long"}, {"name": "item", "type": "long"},
  {"name": "score", "type": "int"}, {"name": "date", "type": "string"}]}"""


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest rating per (user, movie), written as a new snapshot table."""
    out = run_dir(spark, "current_ratings")
    rec.current_ratings(_ratings(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def user_rating_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current ratings as one map from movie to rating. A map holds
    at most the catalogue's movies."""
    entries = F.collect_list(F.struct("movie_id", F.col("rating").cast("int")))
    return rec.current_ratings(_ratings(spark, data_dir)).groupBy("user_id").agg(F.map_from_entries(entries).alias("ratings"))


def item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users in common per unordered movie pair."""
    return rec.item_cooccurrence(_ratings(spark, data_dir))


def similarities(spark: SparkSession, current: DataFrame) -> DataFrame:
    """Cosine similarities of current ratings, written and read back."""
    out = run_dir(spark, "item_cosine")
    rec.item_cosine(current).write.parquet(out)
    return spark.read.parquet(out)


def item_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of movies' current rating vectors (written table)."""
    return similarities(spark, current_ratings(spark, data_dir))


def recommend_items(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Ten best-scoring unrated movies per user."""
    cur = current_ratings(spark, data_dir)
    return rec.recommend(cur, similarities(spark, cur), n)


def recommender_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's newest rating, predicted from all other ratings. The mean absolute
    error and the share of ratings with a prediction are stored beside the result."""
    current = current_ratings(spark, data_dir)
    out = run_dir(spark, "recommender_backtest")
    rec.newest_rating(current).write.parquet(f"{out}/hidden")
    hidden = spark.read.parquet(f"{out}/hidden")
    known = current.join(hidden, ["user_id", "movie_id"], "left_anti")
    rec.predict(hidden, known, similarities(spark, known)).select("user_id", "movie_id", "rating", "predicted").write.parquet(f"{out}/tested")
    tested = spark.read.parquet(f"{out}/tested")
    tested.agg(F.avg(F.abs(F.col("predicted") - F.col("rating"))).alias("mean_absolute_error"),
               F.try_divide(F.count("predicted"), F.count("*")).alias("predicted_share")).write.parquet(f"{out}/report")
    return tested


def recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user '[movie:score,...]' lines written as tab-separated text, plus
    the reverse lookup of users per movie."""
    recs = recommend_items(spark, data_dir)
    out = run_dir(spark, "recommendation_lists")
    recs_path = f"{out}/recs"
    recs.write.parquet(recs_path)
    stored = spark.read.parquet(recs_path)
    write_delimited(rec.recommendation_lists(stored), f"{out}/by_user", "\t")
    rec.users_per_item(stored).repartition("movie_id").sortWithinPartitions("movie_id", "rank").write.parquet(
        f"{out}/by_movie")
    return read_delimited(spark, f"{out}/by_user", "\t", "user_id bigint, list string")


def recommendation_report(spark: SparkSession, data_dir: str, users: DataFrame | None = None) -> DataFrame:
    """Rated and recommended movies with titles for chosen users (default: all)."""
    cur = current_ratings(spark, data_dir)
    recs = rec.recommend(cur, similarities(spark, cur), 10)
    if users is not None:
        keys = users.select(F.col(users.columns[0]).alias("user_id")).distinct()
        cur = cur.join(keys, "user_id", "left_semi")
        recs = recs.join(keys, "user_id", "left_semi")
    rows = cur.select("user_id", F.lit("rated").alias("kind"), "movie_id", F.col("rating").cast("double").alias("value")
                      ).unionByName(recs.select("user_id", F.lit("recommended").alias("kind"), "movie_id",
                                                F.col("score").alias("value")))
    titles = read_table(spark, data_dir, "movies").select("movie_id", "title")
    return rows.join(titles, "movie_id", "left").select("user_id", "kind", "movie_id", "title", "value")


def latest_ratings_per_user(spark: SparkSession, data_dir: str, start: int = 0, stop: int = 9) -> DataFrame:
    """Each user's newest ratings, positions start..stop, newest first."""
    r = _ratings(spark, data_dir).distinct()
    out = latest_per_key(r, "user_id", [F.col("rated_at").desc(), F.col("movie_id")], start, stop)
    return out.select("user_id", "pos", "movie_id", "rating", "rated_at")


def monthly_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, min and max rating by UTC year and month."""
    d = utc_date_from_seconds(F.col("rated_at"))
    return _ratings(spark, data_dir).groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count("*").alias("ratings"), F.avg(F.col("rating").cast("double")).alias("mean"),
        F.min("rating").alias("min"), F.max("rating").alias("max"))


def lookup_user_ratings(spark: SparkSession, data_dir: str, users: DataFrame | None = None) -> DataFrame:
    """All rating rows of a batch of user ids, as one semi join (repeated or
    unknown ids change nothing). The default batch is every rater plus an id
    that does not exist."""
    r = _ratings(spark, data_dir)
    if users is None:
        users = r.select("user_id").unionByName(spark.createDataFrame([(-1,)], "user_id bigint"))
    keys = users.select(F.col(users.columns[0]).alias("user_id")).distinct()
    return r.join(broadcast_if_small(keys), "user_id", "left_semi").select("user_id", "movie_id", "rating", "rated_at")


def page_rows(spark: SparkSession, data_dir: str, offset: int = 0, limit: int = 20) -> DataFrame:
    """One page of the catalogue ordered by exact title, then movie id."""
    movies = read_table(spark, data_dir, "movies").select("movie_id", "title")
    return _page(movies, [F.col("title"), F.col("movie_id")], offset, limit).select("pos", "movie_id", "title")


def sort_within_partitions(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Ratings hash-distributed by user over n files, each sorted by user, time, movie."""
    out = run_dir(spark, "ratings_by_user")
    _swp(_ratings(spark, data_dir), ["user_id"], ["user_id", "rated_at", "movie_id"], n).write.parquet(out)
    return spark.read.parquet(out).select("user_id", "movie_id", "rating", "rated_at",
                                          F.col("file").cast("int"), F.col("pos").cast("bigint"))


def convert_to_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite ratings as Avro records (user, item, score, date) by position."""
    out = run_dir(spark, "ratings_avro")
    _to_avro(_ratings(spark, data_dir).select("user_id", "movie_id", "rating", "rated_at"), out, RATING_AVRO_SCHEMA)
    return read_avro(spark, out).select(F.col("user").cast("bigint"), F.col("item").cast("bigint"),
                                        F.col("score").cast("int"), F.col("date").cast("string"))


CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id, arg_max(rating, rated_at) AS rating, max(rated_at) AS rated_at
FROM ratings GROUP BY user_id, movie_id
"""

ITEM_COOCCURRENCE_SQL = """
WITH r AS (SELECT DISTINCT user_id, movie_id FROM ratings)
SELECT a.movie_id AS item_a, b.movie_id AS item_b, CAST(count(*) AS BIGINT) AS users
FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2
"""

ITEM_COSINE_SQL = f"""
WITH c AS ({CURRENT_RATINGS_SQL}),
n AS (SELECT movie_id, sqrt(sum(CAST(rating AS DOUBLE) * rating)) AS norm FROM c GROUP BY 1),
d AS (SELECT a.movie_id AS item_a, b.movie_id AS item_b, sum(CAST(a.rating AS DOUBLE) * b.rating) AS dot
      FROM c a JOIN c b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2)
SELECT item_a, item_b, CASE WHEN na.norm <> 0 AND nb.norm <> 0 THEN dot / (na.norm * nb.norm) END AS similarity
FROM d JOIN n na ON na.movie_id = item_a JOIN n nb ON nb.movie_id = item_b
"""

RECOMMEND_ITEMS_SQL = f"""
WITH c AS ({CURRENT_RATINGS_SQL}),
s AS (SELECT * FROM ({ITEM_COSINE_SQL}) x WHERE similarity IS NOT NULL),
b AS (SELECT item_a AS j, item_b AS i, similarity FROM s UNION ALL SELECT item_b, item_a, similarity FROM s),
t AS (SELECT c.user_id AS u, b.i, sum(b.similarity * c.rating) AS num, sum(abs(b.similarity)) AS den, count(*) AS k
      FROM c JOIN b ON c.movie_id = b.j GROUP BY 1, 2),
q AS (SELECT u, i, num / den AS score FROM t
      WHERE k >= 2 AND den <> 0 AND NOT EXISTS (SELECT 1 FROM c WHERE c.user_id = t.u AND c.movie_id = t.i)),
r AS (SELECT u, i, score, row_number() OVER (PARTITION BY u ORDER BY round(score, 9) DESC, i) AS rank FROM q)
SELECT u AS user_id, i AS movie_id, score, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
"""

RECOMMENDER_BACKTEST_SQL = f"""
WITH a AS ({CURRENT_RATINGS_SQL}),
p AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id DESC) AS place FROM a),
h AS (SELECT * FROM p WHERE place = 1), c AS (SELECT * FROM p WHERE place > 1),
n AS (SELECT movie_id, sqrt(sum(CAST(rating AS DOUBLE) * rating)) AS norm FROM c GROUP BY 1),
d AS (SELECT x.movie_id AS i, y.movie_id AS j, sum(CAST(x.rating AS DOUBLE) * y.rating) AS dot
      FROM c x JOIN c y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id GROUP BY 1, 2),
s AS (SELECT i, j, dot / (ni.norm * nj.norm) AS sim FROM d JOIN n ni ON ni.movie_id = i JOIN n nj ON nj.movie_id = j
      WHERE ni.norm <> 0 AND nj.norm <> 0),
t AS (SELECT h.user_id, sum(sim * c.rating) AS num, sum(abs(sim)) AS den, count(*) AS k
      FROM h JOIN c ON c.user_id = h.user_id JOIN s ON s.i = h.movie_id AND s.j = c.movie_id GROUP BY 1)
SELECT h.user_id, h.movie_id, h.rating, CASE WHEN k >= 2 AND den <> 0 THEN num / den END AS predicted
FROM h LEFT JOIN t ON t.user_id = h.user_id
"""

RECOMMENDATION_LISTS_SQL = f"""
SELECT user_id, '[' || string_agg(movie_id || ':' || printf('%.3f', round(score, 3)), ',' ORDER BY rank) || ']' AS list
FROM ({RECOMMEND_ITEMS_SQL}) x GROUP BY user_id
"""

RECOMMENDATION_REPORT_SQL = f"""
WITH c AS ({CURRENT_RATINGS_SQL}),
rows AS (
  SELECT user_id, 'rated' AS kind, movie_id, CAST(rating AS DOUBLE) AS value FROM c
  UNION ALL SELECT user_id, 'recommended', movie_id, score FROM ({RECOMMEND_ITEMS_SQL}) x)
SELECT rows.user_id, kind, rows.movie_id, m.title, value FROM rows LEFT JOIN movies m ON rows.movie_id = m.movie_id
"""

LATEST_RATINGS_PER_USER_SQL = """
WITH r AS (SELECT DISTINCT * FROM ratings),
p AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id) - 1 AS pos FROM r)
SELECT user_id, CAST(pos AS INTEGER) AS pos, movie_id, rating, rated_at FROM p WHERE pos BETWEEN 0 AND 9
"""

MONTHLY_RATING_SUMMARY_SQL = """
WITH d AS (SELECT rating, make_timestamp(rated_at * 1000000) AS t FROM ratings)
SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS ratings,
  avg(CAST(rating AS DOUBLE)) AS mean, min(rating) AS min, max(rating) AS max
FROM d GROUP BY 1, 2
"""

LOOKUP_USER_RATINGS_SQL = "SELECT user_id, movie_id, rating, rated_at FROM ratings"

PAGE_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY title COLLATE "C", movie_id) - 1 AS BIGINT) AS pos, movie_id, title
FROM movies ORDER BY title COLLATE "C", movie_id LIMIT 20
"""

CONVERT_TO_AVRO_SQL = """
SELECT user_id AS "user", movie_id AS item, rating AS score, CAST(rated_at AS VARCHAR) AS date FROM ratings
"""
