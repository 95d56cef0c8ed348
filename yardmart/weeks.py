"""Sets of regular-season weeks, the unit in which data is loaded, replaced and reported."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr

from yardmart.model import WEEK_KEY

FIRST_WEEK = 1
LAST_WEEK = 18
REGULAR_SEASON = range(FIRST_WEEK, LAST_WEEK + 1)

# Seasons are calendar years, so lists of seasons and weeks stay small regardless of data volume.
# A feed with more seasons than this session config allows is rejected as corrupt.
MAX_SEASONS_CONFIG_KEY = "spark.yardmart.maxSeasons"
DEFAULT_MAX_SEASONS = 1000

Seasons = int | Iterable[int]
WeekNumbers = int | str | Iterable[int]


def is_regular_season() -> Column:
    """Return a predicate that is true when ``week`` is 1 to 18 and null when ``week`` is null."""
    return expr(f"week BETWEEN {FIRST_WEEK} AND {LAST_WEEK}")


def parse_week_numbers(weeks: WeekNumbers) -> list[int]:
    """Parse one week (``3`` or ``"3"``), an inclusive range (``"1-6"``) or an iterable of weeks."""
    if isinstance(weeks, int):
        return [weeks]
    if not isinstance(weeks, str):
        return list(weeks)
    match = re.fullmatch(r"\s*([0-9]{1,4})\s*(?:-\s*([0-9]{1,4})\s*)?", weeks)
    if not match:
        raise ValueError(
            f"Expected a week such as 3 or a range such as 1-6, not {weeks!r}."
        )
    return list(range(int(match[1]), int(match[2] or match[1]) + 1))


def collect_calendar(df: DataFrame, per_season: int = len(REGULAR_SEASON)) -> list[Row]:
    """Collect a DataFrame that has one row per week, or at most ``per_season`` rows per season."""
    max_seasons = int(
        df.sparkSession.conf.get(MAX_SEASONS_CONFIG_KEY, str(DEFAULT_MAX_SEASONS))
    )
    rows = df.limit(max_seasons * per_season + 1).collect()
    if len(rows) > max_seasons * per_season:
        raise ValueError(
            f"Found more than {max_seasons} seasons; see {MAX_SEASONS_CONFIG_KEY}."
        )
    return rows


def collect_distinct_seasons(*dfs: DataFrame) -> list[int]:
    """Return the sorted distinct seasons across the given DataFrames."""
    seasons_df = reduce(
        DataFrame.union, (df.select(col("season").try_cast("int")) for df in dfs)
    )
    rows = collect_calendar(seasons_df.dropna().distinct(), per_season=1)
    return sorted(season for (season,) in rows)


@dataclass(frozen=True)
class Weeks:
    """A set of ``(season, week)`` pairs, restricted to the regular season."""

    pairs: frozenset[tuple[int, int]] = frozenset()

    def __post_init__(self) -> None:
        invalid_weeks = sorted(
            {week for _, week in self.pairs if week not in REGULAR_SEASON}
        )
        if invalid_weeks:
            raise ValueError(
                f"Weeks run from {FIRST_WEEK} to {LAST_WEEK}; got {invalid_weeks[0]}."
            )

    @classmethod
    def of(cls, seasons: Seasons, weeks: WeekNumbers = REGULAR_SEASON) -> Weeks:
        """Return the given weeks of each season. A reversed or empty week range is an error."""
        week_numbers = parse_week_numbers(weeks)
        if not week_numbers:
            raise ValueError(f"The week range {weeks!r} is reversed or empty.")
        years = [seasons] if isinstance(seasons, int) else seasons
        return cls(
            frozenset((season, week) for season in years for week in week_numbers)
        )

    @classmethod
    def found_in(cls, df: DataFrame) -> Weeks:
        """Return the distinct regular-season weeks in ``df``."""
        weeks_df = df.select(*WEEK_KEY).filter(is_regular_season()).dropna().distinct()
        return cls(frozenset(map(tuple, collect_calendar(weeks_df))))

    def __iter__(self) -> Iterator[tuple[int, int]]:
        return iter(sorted(self.pairs))

    def __len__(self) -> int:
        return len(self.pairs)

    def __or__(self, other: Weeks) -> Weeks:
        return Weeks(self.pairs | other.pairs)

    def __and__(self, other: Weeks) -> Weeks:
        return Weeks(self.pairs & other.pairs)

    def __sub__(self, other: Weeks) -> Weeks:
        return Weeks(self.pairs - other.pairs)

    @property
    def seasons(self) -> list[int]:
        """The distinct seasons in this set, in ascending order."""
        return list(self.by_season())

    def by_season(self) -> dict[int, list[int]]:
        """Return the sorted week numbers, grouped by season."""
        weeks_by_season = defaultdict(list)
        for season, week in self:
            weeks_by_season[season].append(week)
        return dict(weeks_by_season)

    def whole_seasons(self) -> Weeks:
        """Return all regular-season weeks of every season in this set."""
        return Weeks.of(self.seasons)

    def and_later(self) -> Weeks:
        """Return these weeks plus all subsequent weeks in the same season."""
        return Weeks(
            frozenset(
                (season, later_week)
                for season, week in self
                for later_week in range(week, LAST_WEEK + 1)
            )
        )

    def condition(self) -> Column:
        """Return a filter on ``season`` and ``week`` that supports predicate pushdown."""
        seasons_by_weeks = defaultdict(list)
        for season, week_numbers in self.by_season().items():
            seasons_by_weeks[_format_sql_list(week_numbers)].append(season)
        predicates = [
            f"(season IN ({_format_sql_list(seasons)}) AND week IN ({week_numbers}))"
            for week_numbers, seasons in seasons_by_weeks.items()
        ]
        return expr(" OR ".join(predicates) or "false")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ``(season, week)`` pair."""
        if not self:
            return spark.sql("SELECT 0 AS season, 0 AS week LIMIT 0")
        values = ", ".join(f"({_format_sql_list(pair)})" for pair in self)
        return spark.sql(f"SELECT * FROM VALUES {values} AS weeks (season, week)")


def _format_sql_list(numbers: Iterable[int]) -> str:
    return ", ".join(f"{number:d}" for number in numbers)
