"""The data model: keys, measures, table definitions and insight rule thresholds.

A *stat line* is one player's stats for one game. A *team-game* is one team's record for one game,
keyed by season, week, team and opponent. Team codes and player ids are always compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SEASON_KEY = ("season",)
WEEK_KEY = ("season", "week")
TEAM_SEASON_KEY = ("season", "team")
TEAM_WEEK_KEY = ("season", "week", "team")
TEAM_GAME_KEY = ("season", "week", "team", "opponent")
GAME_KEY = ("season", "week", "home_team", "away_team")

MEASURES = (
    "passing_yards",
    "passing_tds",
    "rushing_attempts",
    "rushing_yards",
    "rushing_tds",
    "receptions",
    "receiving_yards",
    "receiving_tds",
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """A stored table's directory name, schema and partition columns.

    Rows are sorted by ``order`` within each file, which enables data skipping on selective scans.
    """

    name: str
    schema: StructType
    partitioning: tuple[str, ...] = WEEK_KEY
    order: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return self.schema.fieldNames()


TEAM_GAME_KEY_TYPES = {"season": INT, "week": INT, "team": TEXT, "opponent": TEXT}
MEASURE_TYPES = dict.fromkeys(MEASURES, LONG)

GAMES = Table(
    "core_games",
    build_schema(
        season=INT,
        week=INT,
        game_id=TEXT,
        game_date=DATE,
        home_team=TEXT,
        away_team=TEXT,
        home_score=INT,
        away_score=INT,
    ),
)

PLAYER_STATS = Table(
    "core_player_game_stats",
    build_schema(
        season=INT,
        week=INT,
        game_id=TEXT,
        team=TEXT,
        opponent=TEXT,
        player_id=TEXT,
        player_name=TEXT,
        position=TEXT,
        **MEASURE_TYPES,
        player_total_yards_official=LONG,
    ),
    order=("team",),
)

METRICS = Table(
    "core_team_week_metrics",
    build_schema(
        **TEAM_GAME_KEY_TYPES,
        team_pass_yards=LONG,
        team_rush_yards=LONG,
        team_receiving_yards=LONG,
        team_pass_tds=LONG,
        team_rush_tds=LONG,
        team_receiving_tds=LONG,
        team_total_yards=LONG,
    ),
)

INSIGHTS = Table(
    "mart_team_week_insights",
    build_schema(
        **TEAM_GAME_KEY_TYPES,
        team_total_yards=LONG,
        pass_share=DOUBLE,
        top_player_name=TEXT,
        top_player_yards=LONG,
        top_player_share=DOUBLE,
        high_dependency_flag=BOOLEAN,
    ),
)

VOLATILITY = Table(
    "mart_team_week_volatility",
    build_schema(**TEAM_GAME_KEY_TYPES, rolling_std_total_yards=DOUBLE),
    partitioning=SEASON_KEY,
)

LOADED_TABLES = (GAMES, PLAYER_STATS, METRICS, INSIGHTS, VOLATILITY)

MART_VIEW = "mart_team_week"
MART_COLUMNS = (
    *TEAM_GAME_KEY,
    "team_total_yards",
    "team_pass_yards",
    "team_rush_yards",
    "pass_share",
    "top_player_name",
    "top_player_yards",
    "top_player_share",
    "rolling_std_total_yards",
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds that trigger each insight rule. All bounds are inclusive."""

    high_dependency: float = 0.45
    pass_heavy: float = 0.75
    run_heavy: float = 0.45
    consistent: float = 15.0


DEFAULT_THRESHOLDS = Thresholds()
