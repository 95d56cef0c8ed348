"""Tests for ``Weeks``, a set of (season, week) pairs."""

import pytest

from tests.support import make_df, collect_sorted_rows
from yardmart.runtime import session_settings
from yardmart.weeks import (
    DEFAULT_MAX_SEASONS,
    MAX_SEASONS_CONFIG_KEY,
    Weeks,
    collect_distinct_seasons,
)


@pytest.mark.parametrize(
    "weeks, numbers",
    [(3, [3]), ("3", [3]), (" 2 - 4 ", [2, 3, 4]), ([18, 1, 1], [1, 18])],
)
def test_parses_supported_week_formats(weeks, numbers):
    assert Weeks.of(2025, weeks).by_season() == {2025: numbers}


@pytest.mark.parametrize("weeks", [0, 19, "6-1", "0-3", "17-19", "one", "1-", "", []])
def test_rejects_invalid_weeks(weeks):
    with pytest.raises(ValueError):
        Weeks.of(2025, weeks)


def test_later_weeks_stay_within_their_season():
    weeks = (Weeks.of(2024, 17) | Weeks.of(2025, [16, 18])).and_later()
    assert weeks.by_season() == {2024: [17, 18], 2025: [16, 17, 18]}


@pytest.mark.parametrize(
    "weeks", [Weeks(), Weeks.of([2022, 2024], "1-2") | Weeks.of(2023, 9)]
)
def test_filter_condition_and_dataframe_match_week_set(spark, weeks):
    calendar = Weeks.of(range(2021, 2026)).to_frame(spark)
    assert Weeks.found_in(calendar.filter(weeks.condition())) == weeks
    assert collect_sorted_rows(weeks.to_frame(spark)) == list(weeks)


def test_found_in_returns_only_regular_season_weeks():
    df = make_df(
        "season int, week int", [(2025, 1), (2025, 1), (2025, 19), (2024, None)]
    )
    assert list(Weeks.found_in(df)) == [(2025, 1)]
    assert collect_distinct_seasons(df) == [2024, 2025]


def test_collect_distinct_seasons_enforces_cardinality_limit(spark):
    ids = spark.range(DEFAULT_MAX_SEASONS + 1).toDF("season")
    with pytest.raises(ValueError, match=MAX_SEASONS_CONFIG_KEY):
        collect_distinct_seasons(ids)
    with session_settings(spark, {MAX_SEASONS_CONFIG_KEY: "5000"}):
        assert len(collect_distinct_seasons(ids)) == DEFAULT_MAX_SEASONS + 1
