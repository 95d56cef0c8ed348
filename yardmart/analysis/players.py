"""Player season and career aggregates from core stat lines, keyed by player id, never by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, count, count_distinct, desc, expr

from yardmart.functions.aggregates import mode_from_counts
from yardmart.operators.ranking import top_k

PLAYER_SEASON_KEY = ("player_id", "season")

# Maps each leaderboard category to the stat column it sums.
CATEGORIES = {
    "passing": "passing_yards",
    "rushing": "rushing_yards",
    "receiving": "receiving_yards",
    "total": "player_total_yards_official",
}


def season_leaders(player_stats: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` players per season and category, each with their most frequent name."""
    # Track weeks played in a bitmask to avoid the extra shuffle of a distinct count.
    totals_by_name = (
        player_stats.filter("player_id IS NOT NULL")
        .groupBy(*PLAYER_SEASON_KEY, "player_name")
        .agg(
            count("*").alias("lines"),
            expr("bit_or(shiftleft(1, week)) AS weeks"),
            *[
                F.sum(measure).alias(category)
                for category, measure in CATEGORIES.items()
            ],
        )
    )
    season_totals = totals_by_name.groupBy(*PLAYER_SEASON_KEY).agg(
        mode_from_counts("player_name", "lines").alias("player_name"),
        bit_count(bit_or("weeks")).cast("long").alias("weeks_played"),
        *[F.sum(category).alias(category) for category in CATEGORIES],
    )
    category_totals = season_totals.unpivot(
        [*PLAYER_SEASON_KEY, "player_name", "weeks_played"],
        list(CATEGORIES),
        "category",
        "yards",
    )
    return top_k(
        category_totals, ["season", "category"], [desc("yards"), "player_id"], k
    ).select(
        "season",
        "category",
        "rank",
        "player_id",
        "player_name",
        "weeks_played",
        "yards",
    )


def player_history(player_stats: DataFrame) -> DataFrame:
    """Return row and team counts, official yards and running career yards per player and season."""
    career_window = Window.partitionBy("player_id").orderBy("season")
    return (
        player_stats.filter("player_id IS NOT NULL")
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            count("*").alias("line_count"),
            count_distinct("team").alias("team_count"),
            F.sum("player_total_yards_official").alias("total_yards"),
        )
        .withColumn("career_yards", F.sum("total_yards").over(career_window))
    )
