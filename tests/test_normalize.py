"""Test normalization of raw feeds with varying schemas into the core tables."""

from datetime import date

import pytest

from tests import league
from tests.support import assert_same_rows, make_df, collect_sorted_rows
from yardmart.model import GAMES, PLAYER_STATS
from yardmart.operators.normalize import normalize_games, normalize_player_stats
from yardmart.sources.feeds import read_feed
from yardmart.weeks import Weeks


def test_minimal_feed_is_conformed_to_core_schema():
    normalized_df = normalize_player_stats(
        make_df("season int, week int, extra int", [(2025, 1, 7)])
    )
    assert normalized_df.schema.toNullable() == PLAYER_STATS.schema
    assert collect_sorted_rows(normalized_df) == [(2025, 1, *[None] * 6, *[0] * 9)]


def test_deduplicates_rows_after_casting():
    assert normalize_player_stats(league.stats()).count() == len(league.STATS_ROWS) - 1


def test_rejects_stats_without_week_column():
    with pytest.raises(ValueError, match="week"):
        normalize_player_stats(league.stats().drop("week"))


@pytest.mark.parametrize(
    "names, expected",
    [
        (["recent_team", "team"], "left"),
        (["team", "recent_team"], "left"),
        (["team", "team"], "left"),
        (["Team", "team"], "right"),
    ],
)
def test_column_resolves_to_leftmost_case_sensitive_match(names, expected):
    stats_df = make_df(
        "season int, week int, a string, b string", [(2025, 1, "left", "right")]
    )
    normalized_df = normalize_player_stats(stats_df.toDF("season", "week", *names))
    assert collect_sorted_rows(normalized_df, "team") == [(expected,)]


def test_null_display_name_does_not_fall_back_to_short_name():
    schema = "season int, week int, player_name string, player_display_name string"
    normalized_df = normalize_player_stats(
        make_df(schema, [(2025, 1, "A.Quill", None)])
    )
    assert collect_sorted_rows(normalized_df, "player_name") == [(None,)]


def test_truncates_fractional_measures_and_fills_missing_with_zero():
    schema = "season long, week double, passing_yards double, rushing_yards double, receptions int"
    normalized_df = normalize_player_stats(
        make_df(schema, [(2025, 2.0, -3.9, float("nan"), None)])
    )
    columns = ["week", "passing_yards", "rushing_yards", "receptions"]
    assert collect_sorted_rows(
        normalized_df, *columns, "player_total_yards_official"
    ) == [(2, -3, 0, 0, -3)]


def test_season_column_is_optional_only_for_single_season_loads():
    no_season_df = league.stats().drop("season")
    normalized_df = normalize_player_stats(no_season_df, Weeks.of(1999, 2))
    assert set(collect_sorted_rows(normalized_df, "season", "week")) == {(1999, 2)}
    with pytest.raises(ValueError, match="season"):
        normalize_player_stats(no_season_df, Weeks.of([1999, 2000]))


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_normalized_rows_match_across_file_formats(spark, tmp_path, file_format):
    path = str(tmp_path / "feed")
    league.stats().write.format(file_format).option("header", True).save(path)
    normalized_df = normalize_player_stats(read_feed(spark, path, file_format))
    assert_same_rows(normalized_df, normalize_player_stats(league.stats()))


def test_generates_game_ids_only_for_weeks_with_all_null_ids():
    schedule_df = make_df(
        "season int, week int, game_id string, home_team string, away_team string",
        [
            (2025, 3, None, "AAA", "BBB"),
            (2025, 3, None, None, "CCC"),
            (2025, 4, None, "AAA", "BBB"),
            (2025, 4, "", "CCC", "DDD"),
        ],
    )
    assert collect_sorted_rows(normalize_games(schedule_df), "week", "game_id") == [
        (3, "2025_W3_BBB_at_AAA"),
        (3, "2025_W3_CCC_at_None"),
        (4, None),
        (4, ""),
    ]


def test_weekless_schedule_is_exploded_into_requested_weeks_of_its_season():
    game_date = date(2021, 9, 5)
    schedule_df = make_df(
        "season int, game_date date, home_team string", [(2021, game_date, "AAA")] * 2
    )
    games_df = normalize_games(schedule_df, Weeks.of(2021, "1-2") | Weeks.of(2022, 3))
    assert games_df.schema.toNullable() == GAMES.schema
    assert collect_sorted_rows(games_df) == [
        (2021, 1, "2021_W1_AWAY_at_AAA", game_date, "AAA", None, None, None),
        (2021, 2, "2021_W2_AWAY_at_AAA", game_date, "AAA", None, None, None),
    ]
