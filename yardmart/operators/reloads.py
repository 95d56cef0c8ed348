"""Resolve reload requests, select the reloaded rows and diff the resulting marts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, struct, when

from yardmart.model import TEAM_GAME_KEY, WEEK_KEY
from yardmart.weeks import FIRST_WEEK, LAST_WEEK, Weeks, collect_calendar

DEVIATION_TOLERANCE = 1e-6

_COMPARED_VALUE_COLUMNS = (
    "team_pass_yards",
    "team_rush_yards",
    "top_player_name",
    "top_player_yards",
)
# `diff_marts` reads only these columns and the rolling standard deviation derived from them.
COMPARED_COLUMNS = (*TEAM_GAME_KEY, *_COMPARED_VALUE_COLUMNS, "team_total_yards")


def rejection_reason() -> Column:
    """Return the reason a request is invalid, or null if it is valid."""
    first_week = col("first_week")
    last_week = col("last_week")
    return (
        when(
            col("season").isNull() | first_week.isNull() | last_week.isNull(),
            "incomplete",
        )
        .when(first_week > last_week, "reversed")
        .when((first_week < FIRST_WEEK) | (last_week > LAST_WEEK), "out_of_range")
    )


def get_effective_requests(requests: DataFrame) -> DataFrame:
    """Return the ``request_id`` of the latest valid request for each requested week."""
    return (
        requests.filter(rejection_reason().isNull())
        .withColumn("week", explode(sequence("first_week", "last_week")))
        .groupBy(*WEEK_KEY)
        .agg(
            F.max(struct("requested_at", "request_id"))["request_id"].alias(
                "request_id"
            )
        )
    )


@dataclass(frozen=True)
class Corrections:
    """The effective request for each ``(season, week)`` to be reloaded.

    A request overwrites entire weeks, so applying all requests in order is equivalent to applying
    only the latest one per week. Any number of requests therefore needs only a single write.
    """

    request_ids: Mapping[tuple[int, int], int]

    @classmethod
    def from_requests(cls, requests: DataFrame) -> Corrections:
        """Build corrections from a table of requests, ignoring invalid ones."""
        effective_requests = collect_calendar(get_effective_requests(requests))
        return cls(
            {(row.season, row.week): row.request_id for row in effective_requests}
        )

    @property
    def weeks(self) -> Weeks:
        """The weeks to overwrite, including those whose reload returned no rows."""
        return Weeks(frozenset(self.request_ids))

    def select(self, reloaded: DataFrame) -> DataFrame:
        """Filter reloaded rows to those from the effective request for their week."""
        keys = ", ".join(
            f"({season:d}, {week:d}, {request_id:d}L)"
            for (season, week), request_id in self.request_ids.items()
        )
        is_effective = f"(season, week, request_id) IN ({keys})" if keys else "false"
        return reloaded.filter(self.weeks.condition()).filter(is_effective)

    def replace(self, rows: DataFrame, replacements: DataFrame) -> DataFrame:
        """Replace the corrected weeks in ``rows`` with ``replacements``."""
        return rows.filter(~self.weeks.condition()).unionByName(replacements)


def diff_marts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return differing team-games as ``added``, ``removed``, ``changed`` or ``volatility_only``."""

    def build_snapshot(mart: DataFrame, alias: str) -> DataFrame:
        values = struct(
            struct(*_COMPARED_VALUE_COLUMNS).alias("figures"),
            col("team_total_yards").alias("total"),
            col("rolling_std_total_yards").alias("deviation"),
        )
        return mart.select(*TEAM_GAME_KEY, values.alias(alias))

    old_std = col("old.deviation")
    new_std = col("new.deviation")
    std_changed = (old_std.isNull() != new_std.isNull()) | (
        F.abs(old_std - new_std) > DEVIATION_TOLERANCE
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old.figures") != col("new.figures"), "changed")
        .when(std_changed, "volatility_only")
    )
    joined = build_snapshot(old, "old").join(
        build_snapshot(new, "new"), list(TEAM_GAME_KEY), "full"
    )
    return joined.select(
        *TEAM_GAME_KEY,
        change_type.alias("change"),
        col("old.total").alias("old_total_yards"),
        col("new.total").alias("new_total_yards"),
        old_std.alias("old_rolling_std"),
        new_std.alias("new_rolling_std"),
    ).filter("change IS NOT NULL")
