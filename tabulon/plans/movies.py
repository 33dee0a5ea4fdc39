"""Movie ratings: item similarity, popularity, per-movie and per-user statistics, catalog.

Jobs read ``movie_ratings`` (and ``movies`` for titles and genres) from a
folder of tables.  Ratings count as stored unless a job says otherwise:
repeated rows, re-ratings and out-of-range values stay; null ratings are
ignored where a rating value is needed.  The ``*_SQL`` constants state the
same results over views named after the tables.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions import keyed_fraction, split_tags
from tabulon.operators.similarity import (
    DEFAULT_PAIR_BUDGET,
    MAX_BROADCAST_ROWS,
    added_pair_totals,
    by_item_id,
    item_raters,
    items_with_strong_pairs,
    likely_strong_pairs,
    neighbours_of,
    ordered_pair_totals,
    pair_tasks,
    pair_totals,
    rating_totals,
    rows_per_user,
    score_pairs,
    sum_pair_totals,
    totals_of_pairs,
    user_item_totals,
)
from tabulon.operators.joins import attach_titles
from tabulon.operators.store import Clustered, VersionedStore
from tabulon.operators.tables import filter_compare
from tabulon.operators.windows import top_k_per_group
from tabulon.session import new_output_dir, write_table
from tabulon.sources import read_table


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_ratings")


def _movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movies")


# ---------------------------------------------------------------- similarity

def pair_similarity(ratings: DataFrame, pair_budget: int = DEFAULT_PAIR_BUDGET,
                    min_strength: int = 0) -> DataFrame:
    """Pair table ``movie_a < movie_b``, ``score``, ``strength`` from rating rows.

    With ``min_strength``, movies without a pair above it are left out before
    pairs are formed; pairs at or below it may still occur.

    Rated rows per user (a scan and a partial count) bound each user's item
    count, so heavy users are found without recomputing the per-user totals.
    """
    rated = ratings.where(F.col("rating").isNotNull())
    counts = rated.groupBy(F.col("user_id").alias("user")).agg(F.count("*").alias("n"))
    # Read several times: for the bounds of items, the lists of users and both sides of the pairs.
    out = new_output_dir(ratings.sparkSession, "user_movie_totals")
    totals = write_table(user_item_totals(rated), f"{out}/all")
    if min_strength:
        totals = write_table(items_with_strong_pairs(totals, min_strength), f"{out}/strong")
    return score_pairs(pair_totals(totals, pair_budget, counts))


def movie_pair_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cosine score and strength of every co-rated movie pair; return the table."""
    pairs = pair_similarity(_ratings(spark, tables_dir))
    return write_table(pairs, new_output_dir(spark, "movie_pair_similarity"))


_PAIRS_CTE = """
WITH r AS (SELECT user_id, movie_id, rating FROM movie_ratings WHERE rating IS NOT NULL),
p AS (
  SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS strength,
         sum(a.rating * b.rating) AS sxy, sum(a.rating * a.rating) AS sxx, sum(b.rating * b.rating) AS syy
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
  GROUP BY 1, 2),
s AS (
  SELECT movie_a, movie_b, strength,
         CASE WHEN sqrt(sxx) * sqrt(syy) = 0 THEN 0.0 ELSE sxy / (sqrt(sxx) * sqrt(syy)) END AS score
  FROM p)
"""

MOVIE_PAIR_SIMILARITY_SQL = _PAIRS_CTE + "SELECT movie_a, movie_b, score, strength FROM s"


def rank_neighbours(cands: DataFrame, k: int) -> DataFrame:
    """Order by score rounded to 9 places, then strength, then id; keep k; number 1..k.

    The limit runs first (a per-partition top-k), so the numbering window
    sees only k rows.
    """
    return cands.orderBy(
        F.round("score", 9).desc(), F.col("strength").desc(), F.col("movie_id").asc()
    ).limit(k).withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.round("score", 9).desc(), F.col("strength").desc(),
                                           F.col("movie_id").asc())).cast("int"),
    )


def similar_movies(spark: SparkSession, tables_dir: str, target: int = 7, min_score: float = 0.97,
                   min_strength: int = 50, k: int = 10) -> DataFrame:
    """The k movies most similar to ``target`` above strict thresholds, with titles.

    Only the target's raters are paired with their other ratings, row by row, so
    no task holds a table of all users and movies; the top k is a bounded
    ``TakeOrderedAndProject``, and the k-row result is joined to the catalog for titles.
    """
    cands = neighbours_of(rating_totals(_ratings(spark, tables_dir)), target).where(
        (F.col("score") > F.lit(min_score)) & (F.col("strength") > F.lit(min_strength))
    ).select(F.col("item").alias("movie_id"), "score", "strength")
    top = rank_neighbours(cands, k)
    return attach_titles(top, _movies(spark, tables_dir), "movie_id").select(
        "rank", "movie_id", "title", "score", "strength")


SIMILAR_MOVIES_SQL = _PAIRS_CTE + """,
c AS (
  SELECT CASE WHEN movie_a = 7 THEN movie_b ELSE movie_a END AS movie_id, score, strength
  FROM s WHERE (movie_a = 7 OR movie_b = 7) AND score > 0.97 AND strength > 50),
t AS (
  SELECT *, CAST(row_number() OVER (ORDER BY round(score, 9) DESC, strength DESC, movie_id) AS INTEGER) AS rank
  FROM c)
SELECT t.rank, t.movie_id, m.title, t.score, t.strength
FROM t LEFT JOIN movies m USING (movie_id) WHERE t.rank <= 10
"""


def neighbour_table(pairs: DataFrame, min_score: float, min_strength: int, k: int) -> DataFrame:
    """Each movie's top-k neighbours from a pair table (a pair serves both its movies)."""
    kept = filter_compare(pairs, F.col("score") > F.lit(min_score), F.col("strength") > F.lit(min_strength))
    both = kept.select(
        F.col("movie_a").alias("movie_id"), F.col("movie_b").alias("neighbour_id"), "score", "strength"
    ).unionByName(kept.select(
        F.col("movie_b").alias("movie_id"), F.col("movie_a").alias("neighbour_id"), "score", "strength"
    ))
    ranked = top_k_per_group(
        both, ["movie_id"],
        [F.round("score", 9).desc(), F.col("strength").desc(), F.col("neighbour_id").asc()], k,
    )
    return ranked.select("movie_id", F.col("rank").cast("int"), "neighbour_id", "score", "strength")


def all_neighbours(ratings: DataFrame, min_score: float = 0.97, min_strength: int = 50, k: int = 10) -> DataFrame:
    """Every movie's top-k neighbour table from rating rows."""
    return neighbour_table(pair_similarity(ratings, min_strength=min_strength), min_score, min_strength, k)


def similar_movies_all_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every movie's top-k neighbour table; return it."""
    return write_table(all_neighbours(_ratings(spark, tables_dir)), new_output_dir(spark, "similar_movies_all_targets"))


SIMILAR_MOVIES_ALL_TARGETS_SQL = _PAIRS_CTE + """,
kept AS (SELECT * FROM s WHERE score > 0.97 AND strength > 50),
b AS (SELECT movie_a AS movie_id, movie_b AS neighbour_id, score, strength FROM kept
      UNION ALL SELECT movie_b, movie_a, score, strength FROM kept),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY movie_id
        ORDER BY round(score, 9) DESC, strength DESC, neighbour_id) AS INTEGER) AS rank FROM b)
SELECT movie_id, rank, neighbour_id, score, strength FROM ranked WHERE rank <= 10
"""


def approx_similar_pairs(spark: SparkSession, tables_dir: str, min_score: float = 0.97,
                         min_strength: int = 50) -> DataFrame:
    """Movie pairs above strict score and strength thresholds, with exact score and strength.

    A sample of users proposes pairs that are likely strong enough, and only
    their totals are summed over all ratings.  Few pairs just above the strength
    threshold may be missed; none is reported that does not belong.
    """
    totals = write_table(user_item_totals(_ratings(spark, tables_dir)), new_output_dir(spark, "user_movie_totals"))
    totals = write_table(items_with_strong_pairs(totals, min_strength), new_output_dir(spark, "strong_movie_totals"))
    likely = write_table(likely_strong_pairs(totals, min_strength), new_output_dir(spark, "likely_pairs"))
    pairs = score_pairs(totals_of_pairs(totals, likely))
    return filter_compare(pairs, F.col("score") > F.lit(min_score), F.col("strength") > F.lit(min_strength))


# ---------------------------------------------------------------- incremental pairs

PAIR_STORE_TABLES = {
    "user_items": Clustered("user bigint, item bigint, c bigint, s double, q double", ("user", "item")),
    "pairs": Clustered("item_l bigint, item_r bigint, n bigint, sxy double, sxx double, syy double", ("item_l", "item_r")),
}


def _totals_by_user(ratings: DataFrame, tasks: int) -> DataFrame:
    return user_item_totals(ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating").repartition(tasks, "user_id"))


def _for_lookup(order: DataFrame) -> DataFrame:
    """The order of items for joins; sent to every task while small, so that a user's rows stay where they are."""
    return F.broadcast(order) if order.count() <= MAX_BROADCAST_ROWS else order


def create_pair_store(spark: SparkSession, path: str, ratings: DataFrame, batch_id: str) -> VersionedStore:
    """Write the base pair totals and per user-movie totals of ``ratings`` as version 0.

    Both lie in buckets, by user and by the movie of a pair with fewer raters.
    Which movie that is stays as first written, so that later batches add to a
    pair in its own bucket.
    """
    store = VersionedStore(spark, path, PAIR_STORE_TABLES)
    tasks = pair_tasks(rows_per_user(ratings.where(F.col("rating").isNotNull()).select(F.col("user_id").alias("user"))))
    store.commit({
        "user_items": _totals_by_user(ratings, tasks),
        "item_order": lambda written: item_raters(written["user_items"]),
        "pairs": lambda written: ordered_pair_totals(written["user_items"], _for_lookup(written["item_order"]), tasks),
    }, batch_id, buckets=tasks)
    return store


def apply_pair_batch(store: VersionedStore, batch_rows: DataFrame, batch_id: str, max_layers: int = 8) -> bool:
    """Add a batch of rating rows to the stored pair totals; False if it was already applied.

    Pair sums are additive, so the batch is committed as a delta layer: the
    batch's user-movie totals and what it adds to every pair it touches.  The
    work and the written rows grow with the batch's users, not with the
    stored pair table.  Once ``max_layers`` deltas sit on the base they are
    folded into a new base, which bounds the work of every read.
    """
    if store.has_batch(batch_id):
        return False
    tasks = store.buckets()
    known = store.read_layers("item_order")

    def added(written: dict[str, DataFrame]) -> DataFrame:
        batch = written["user_items"]
        old = _sum_items(store.read_layers("user_items").join(batch.select("user").distinct(), "user", "left_semi"))
        return added_pair_totals(old, batch, _for_lookup(known.unionByName(written["item_order"])), tasks)

    store.commit({
        "user_items": _totals_by_user(batch_rows, tasks),
        "item_order": lambda written: item_raters(written["user_items"]).join(known, "item", "left_anti"),
        "pairs": added,
    }, batch_id, kind="delta")
    if store.delta_count() >= max_layers:
        compact_pair_store(store, f"compact-after:{batch_id}")
    return True


def _sum_items(items: DataFrame) -> DataFrame:
    return items.groupBy("user", "item").agg(F.sum("c").alias("c"), F.sum("s").alias("s"), F.sum("q").alias("q"))


def _sum_pairs(pairs: DataFrame) -> DataFrame:
    return sum_pair_totals(pairs, "item_l", "item_r")


def compact_pair_store(store: VersionedStore, batch_id: str) -> int:
    """Fold the base and its delta layers into a new base version."""
    return store.compact({"user_items": _sum_items, "item_order": lambda order: order, "pairs": _sum_pairs}, batch_id)


def read_pair_similarity(store: VersionedStore) -> DataFrame:
    """Current pair table: base and delta totals summed per pair, then scored."""
    return score_pairs(by_item_id(_sum_pairs(store.read_layers("pairs"))))


def update_pair_similarity(spark: SparkSession, tables_dir: str,
                           cutoff: str = "2019-07-01 00:00:00") -> DataFrame:
    """Build pair totals from rows received before ``cutoff``, then merge the later rows.

    The store keeps per-pair sums and per user-movie totals, so the batch
    only revisits the pairs of users who appear in it.  The batch id is
    recorded; applying the same batch again changes nothing.
    """
    ratings = _ratings(spark, tables_dir)
    at = F.col("received_at")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    path = new_output_dir(spark, "pair_similarity_store")
    store = create_pair_store(spark, path, ratings.where(at < cut), f"base:received_at<{cutoff}")
    apply_pair_batch(store, ratings.where(at >= cut), f"batch:received_at>={cutoff}")
    return read_pair_similarity(store)


# ---------------------------------------------------------------- popularity and statistics

def popular_movies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k movies with the most rating rows (all rows count), with titles."""
    counts = _ratings(spark, tables_dir).groupBy("movie_id").agg(F.count("*").alias("n_ratings"))
    order = [F.col("n_ratings").desc(), F.col("movie_id").asc()]
    # Per-partition top-k first; the numbering window then sees only k rows.
    top = counts.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return attach_titles(top, _movies(spark, tables_dir), "movie_id").select("rank", "movie_id", "title", "n_ratings")


POPULAR_MOVIES_SQL = """
WITH c AS (SELECT movie_id, count(*) AS n_ratings FROM movie_ratings GROUP BY movie_id),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank FROM c)
SELECT r.rank, r.movie_id, m.title, r.n_ratings FROM r LEFT JOIN movies m USING (movie_id) WHERE rank <= 10
"""


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie: all rows, non-null ratings, distinct raters, mean, min and max rating."""
    r = F.col("rating")
    return _ratings(spark, tables_dir).groupBy("movie_id").agg(
        F.count("*").alias("n_rows"),
        F.count(r).alias("n_ratings"),
        F.count_distinct(F.when(r.isNotNull(), F.col("user_id"))).alias("raters"),
        F.avg(r).alias("mean_rating"),
        F.min(r).alias("min_rating"),
        F.max(r).alias("max_rating"),
    )


MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(*) AS n_rows, count(rating) AS n_ratings,
       count(DISTINCT CASE WHEN rating IS NOT NULL THEN user_id END) AS raters,
       avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM movie_ratings GROUP BY movie_id
"""


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: rows, distinct movies, mean rating, first and last rating time."""
    return _ratings(spark, tables_dir).groupBy("user_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("movie_id").alias("movies"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT movie_id) AS movies, avg(rating) AS mean_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM movie_ratings GROUP BY user_id
"""


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share of all rows per distinct rating value (null is a value here).

    The total comes from the Parquet footers (a row count needs no data
    pages), so the shares need no second pass over the ratings.
    """
    ratings = _ratings(spark, tables_dir)
    total = read_table(spark, tables_dir, "movie_ratings").count()
    return ratings.groupBy("rating").agg(F.count("*").alias("n_rows")).select(
        "rating", "n_rows", F.try_divide(F.col("n_rows").cast("double"), F.lit(float(total))).alias("share")
    )


RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS n_rows, count(*) / (SELECT count(*) FROM movie_ratings) AS share
FROM movie_ratings GROUP BY rating
"""


def genre_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre token: catalog movies, rating rows on them and their mean rating.

    Ratings are reduced to one row per movie before meeting the genre rows,
    so a movie holding a large share of the ratings is one row in that join.
    """
    per_movie = (
        _ratings(spark, tables_dir).where(F.col("rating").isNotNull())
        .groupBy("movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    )
    tokens = movie_genres(_movies(spark, tables_dir)).select("movie_id", "genre").distinct()
    joined = tokens.join(per_movie, "movie_id", "left")
    return joined.groupBy("genre").agg(
        F.count("*").alias("movies"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_ratings"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("mean_rating"),
    )


_GENRE_TOKENS_CTE = """
WITH g AS (
  SELECT movie_id, genres, regexp_replace(genres, '\\|+$', '') AS stripped FROM movies),
l AS (
  SELECT movie_id,
         CASE WHEN genres IS NULL THEN NULL
              WHEN stripped = '' AND genres <> '' THEN []::VARCHAR[]
              ELSE string_split(stripped, '|') END AS genres
  FROM g)
"""

GENRE_POPULARITY_SQL = _GENRE_TOKENS_CTE + """,
t AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM l),
pm AS (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM movie_ratings
       WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT genre, count(*) AS movies, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_ratings,
       sum(total) / sum(n) AS mean_rating
FROM t LEFT JOIN pm USING (movie_id) GROUP BY genre
"""


def approx_distinct_raters(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per movie: exact rows and a HyperLogLog estimate of distinct raters, with a relative deviation of ``rsd``.

    Sketches are mergeable and stay small while a movie has few raters, and a task
    sorts its rows rather than hold the sketches of very many movies at once.
    """
    # A sketch of 2 ** size registers is off by about 0.83 / sqrt(2 ** size).
    size = min(21, max(4, math.ceil(2 * math.log2(0.83 / rsd))))
    return _ratings(spark, tables_dir).groupBy("movie_id").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", size)).alias("raters_approx"),
    )


def approx_movie_median_rating(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per movie with a rating: exact count and an approximate median (a stored value).

    ``percentile_approx`` keeps a bounded quantile sketch per movie with rank
    error about 1/accuracy of the count, so a movie with a large share of
    the rows costs no more memory than any other.
    """
    r = F.col("rating")
    return _ratings(spark, tables_dir).where(r.isNotNull()).groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        F.percentile_approx(r, 0.5, accuracy).alias("median_approx"),
    )


# ---------------------------------------------------------------- catalog and splits

def movie_catalog(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", "title", split_tags("genres").alias("genres"))


def load_movie_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalog with genres split into a list; return the table."""
    return write_table(movie_catalog(_movies(spark, tables_dir)), new_output_dir(spark, "movie_catalog"))


LOAD_MOVIE_CATALOG_SQL = _GENRE_TOKENS_CTE + """
SELECT m.movie_id, m.title, l.genres FROM movies m JOIN l USING (movie_id)
"""


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per movie and genre position: ``movie_id``, ``pos``, ``genre``."""
    return movies.select("movie_id", F.posexplode(split_tags("genres")).alias("pos", "genre")).select(
        "movie_id", F.col("pos").cast("int"), "genre"
    )


def movie_genre_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_genres(_movies(spark, tables_dir))


MOVIE_GENRE_ROWS_SQL = _GENRE_TOKENS_CTE + """
SELECT movie_id, CAST(generate_subscripts(genres, 1) - 1 AS INTEGER) AS pos, unnest(genres) AS genre
FROM l WHERE genres IS NOT NULL AND len(genres) > 0
"""


def keyed_split(ratings: DataFrame, seed: int = 12345, train_share: float = 0.7) -> DataFrame:
    """Add ``split`` ('train'/'test') from a keyed MD5 hash of (seed, user, movie)."""
    h = keyed_fraction(f"{seed}:", F.col("user_id"), ":", F.col("movie_id"))
    return ratings.withColumn("split", F.when(h < F.lit(train_share), F.lit("train")).otherwise(F.lit("test")))


def keyed_split_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_split(_ratings(spark, tables_dir))


KEYED_SPLIT_RATINGS_SQL = """
SELECT *, CASE WHEN ('0x' || substr(md5('12345:' || user_id || ':' || movie_id), 1, 8))::UBIGINT
                    / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS split
FROM movie_ratings
"""
