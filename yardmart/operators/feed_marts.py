"""Marts computed on the fly from a statistics feed, for queries that do not need a store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from yardmart.model import DEFAULT_THRESHOLDS, TEAM_GAME_KEY, Thresholds
from yardmart.operators import marts
from yardmart.operators.normalize import conform_player_stats, official_total_yards
from yardmart.operators.repeats import deduplicate_for_sum
from yardmart.runtime import checkpoint
from yardmart.weeks import Weeks


@dataclass(frozen=True)
class FeedMarts:
    """Views over conformed stat lines that may contain duplicates. Each shuffles them at most once.

    Deduplication is the expensive step, so each view does the minimum: sums deduplicate only the
    rows that contribute to them, and the top player needs no deduplication. Views that reuse the
    team-game aggregates checkpoint them eagerly to shared storage.
    """

    lines: DataFrame
    thresholds: Thresholds = DEFAULT_THRESHOLDS

    @classmethod
    def of(cls, stats: DataFrame, weeks: Weeks | None = None) -> FeedMarts:
        """Create views over a raw feed for ``weeks`` (default: all regular-season weeks)."""
        return cls(conform_player_stats(stats, weeks))

    def metrics(self, sums: Mapping[str, str] = marts.METRIC_SUMS) -> DataFrame:
        """Return the rows of ``core_team_week_metrics``."""
        lines = self.lines.drop("player_total_yards_official")
        return marts.aggregate_team_week_metrics(
            deduplicate_for_sum(lines, TEAM_GAME_KEY, list(sums)), sums
        )

    def yards(self) -> DataFrame:
        """Return passing, rushing and total yards and the pass share for each team-game."""
        return marts.with_pass_share(self.metrics(marts.YARD_SUMS))

    def volatility(self) -> DataFrame:
        """Return :meth:`yards` with the rolling standard deviation and game-over-game change."""
        return marts.with_trend(checkpoint(self.yards()))

    def top_players(self) -> DataFrame:
        """Return the top player for each team and week."""
        return marts.top_players(self.lines)

    def totals(self, sums: Mapping[str, str] = marts.METRIC_SUMS) -> DataFrame:
        """Return the team-game sums and top stat lines that feed all marts, clustered by week."""
        # Compute the derived column after the shuffle to keep shuffled rows narrow.
        total_col = "player_total_yards_official"
        player_cols = ("position", "player_id", "player_name")

        def aggregate_totals(
            deduped_df: DataFrame, partition_cols: Sequence[str]
        ) -> DataFrame:
            lines = deduped_df.withColumn(total_col, official_total_yards())
            return marts.side_totals(lines, sums, partition_cols)

        return deduplicate_for_sum(
            self.lines.drop(total_col),
            [*TEAM_GAME_KEY, *player_cols],
            list(sums),
            aggregate_totals,
        )

    def insights(self) -> DataFrame:
        """Return :meth:`yards` with the top player, that player's share and the dependency flag."""
        totals = checkpoint(self.totals(marts.YARD_SUMS))
        team_games = marts.join_top_player(marts.select_metrics(totals), totals)
        return marts.with_insights(team_games, self.thresholds)

    def team_weeks(self) -> DataFrame:
        """Combine :meth:`insights` and :meth:`volatility` into the equivalent of ``mart_team_week``."""
        totals = checkpoint(self.totals(marts.YARD_SUMS))
        team_games = marts.join_top_player(
            marts.with_trend(marts.select_metrics(totals)), totals
        )
        return marts.with_insights(team_games, self.thresholds)
