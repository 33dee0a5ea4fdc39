"""Joins: rows with their group's aggregate, per-user co-ratings and id lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.operators.similarity import heavy_user_salts, rows_per_user, salted_user_join


def join_group_stat(df: DataFrame, keys: Sequence[str], agg: Column, name: str) -> DataFrame:
    """Inner join of each row to its group's aggregate ``agg`` (named ``name``).

    Rows with a null key find no group and drop out, as in any inner
    equi-join.  The aggregate is partial per partition, so a hot group sends
    one row per partition to the shuffle; AQE broadcasts or skew-splits the
    join at run time from the aggregate's real size.
    """
    stats = df.groupBy(*keys).agg(agg.alias(name))
    return df.join(stats, list(keys), "inner")


def corated_pairs(ratings: DataFrame, user: str = "user_id", item: str = "movie_id", rating: str = "rating",
                  pair_budget: int = 2_000_000) -> DataFrame:
    """One row per co-rating: the same user's rows on items ``item_a < item_b``, with both ratings.

    A user with n rows on one item and m on the other gives n*m rows.  Heavy
    users are salted so one user's pairs spread over several tasks.
    """
    rows = ratings.where(F.col(rating).isNotNull()).select(
        F.col(user).alias("user"), F.col(item).alias("item"), F.col(rating).alias("r")
    )
    counts = rows_per_user(rows)
    joined = salted_user_join(rows, rows, heavy_user_salts(counts, counts, pair_budget))
    return joined.where(F.col("item_l") < F.col("item_r")).select(
        F.col("user").alias(user), F.col("item_l").alias("item_a"), F.col("item_r").alias("item_b"),
        F.col("r_l").alias("rating_a"), F.col("r_r").alias("rating_b"),
    )


def attach_titles(df: DataFrame, items: DataFrame, key: str, title: str = "title") -> DataFrame:
    """Left-join a title per id; ids missing from ``items`` keep a null title.

    ``items`` must be unique on ``key`` so the join cannot multiply rows.
    """
    return df.join(items.select(key, title), key, "left")
