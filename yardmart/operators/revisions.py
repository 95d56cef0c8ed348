"""Select the latest player stats and summarize revisions. The core table keeps every version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from yardmart.model import MEASURES, TEAM_WEEK_KEY
from yardmart.operators.normalize import conform_player_stats, official_total_yards
from yardmart.operators.repeats import merge_duplicates

PLAYER_GAME_KEY = (*TEAM_WEEK_KEY, "player_id")


def select_published_stats(
    stats: DataFrame, keys: Sequence[str] = PLAYER_GAME_KEY
) -> DataFrame:
    """Select keys, measures and ``published_at`` from raw rows with a non-null team and player."""
    return (
        conform_player_stats(stats, carry=["published_at"])
        .filter("team IS NOT NULL AND player_id IS NOT NULL")
        .select(*keys, *MEASURES, "published_at")
    )


def get_latest_stats(published_stats: DataFrame) -> DataFrame:
    """Return the most recently published row for each player and game.

    Null timestamps sort as oldest, and ties go to the greater measures. This is a total order,
    so merging is idempotent and independent of how the rows are batched.
    """
    return (
        published_stats.groupBy(*PLAYER_GAME_KEY)
        .agg(F.max(struct("published_at", *MEASURES)).alias("latest"))
        .select(
            *PLAYER_GAME_KEY,
            *[f"latest.{name}" for name in (*MEASURES, "published_at")],
        )
    )


def summarize_revisions(stats: DataFrame) -> DataFrame:
    """Return the player-games with multiple versions and their net change in yards.

    Rows are keyed by player and game, so two games in one week are not treated as revisions. A
    version is a distinct set of measures; duplicates do not count. The change is measured from
    the earliest published version to the latest, as chosen by :func:`get_latest_stats`. It is 0
    if a revision was reverted.
    """
    keys = [*PLAYER_GAME_KEY, "game_id", "opponent"]

    def build_version(timestamp_column: str) -> Column:
        return struct(
            timestamp_column, *MEASURES, official_total_yards().alias("yards")
        )

    timestamp_aggs = {"since": F.min("published_at"), "until": F.max("published_at")}
    return (
        merge_duplicates(
            select_published_stats(stats, keys), [*keys, *MEASURES], **timestamp_aggs
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("versions"),
            F.min(build_version("since")).alias("original"),
            F.max(build_version("until")).alias("latest"),
        )
        .filter("versions > 1")
        .selectExpr(
            *keys,
            "versions",
            "original.since AS first_published_at",
            "latest.until AS last_published_at",
            "original.yards AS original_yards",
            "latest.yards - original.yards AS yards_change",
        )
    )
