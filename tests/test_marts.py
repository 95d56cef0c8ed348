"""Check metrics, insights and volatility against hand-calculated values."""

import pytest
from pyspark.sql import functions as F

from tests import league
from tests.support import assert_same_rows, make_df, collect_sorted_rows
from yardmart.model import INSIGHTS, METRICS, VOLATILITY, Thresholds
from yardmart.operators import marts
from yardmart.operators.feed_marts import FeedMarts
from yardmart.operators.normalize import conform_player_stats, normalize_player_stats
from yardmart.sources.feeds import read_table

LINE_SCHEMA = (
    "season int, week int, team string, opponent string, player_id string, "
    "passing_yards int, rushing_yards int"
)


def make_feed_marts(*rows):
    return FeedMarts.of(make_df(LINE_SCHEMA, rows))


def test_team_week_mart_matches_expected_values():
    team_weeks_df = FeedMarts.of(league.stats()).team_weeks()
    mart_df = team_weeks_df.select(
        "week",
        "team",
        "team_total_yards",
        F.round("pass_share", 6),
        "top_player_name",
        F.round("top_player_share", 6),
        "high_dependency_flag",
        F.round("rolling_std_total_yards", 6),
        "wow_change",
    )
    assert collect_sorted_rows(mart_df) == [
        (1, "AAA", 300, 0.666667, "Ada", 0.7, True, None, None),
        (1, "BBB", 400, 0.625, "Bo", 0.625, True, None, None),
        (2, "AAA", 320, 0.5, "Ada", 0.5, True, 14.142136, 20),
        (2, "CCC", 0, None, "Cy", None, False, None, None),
        (3, "AAA", 310, 0.8, "Ada", 0.870968, True, 10.0, -10),
        (3, "BBB", 200, 0.45, "Bo", 0.45, True, 141.421356, -200),
    ]


def test_operator_outputs_match_declared_schemas():
    stats_df = normalize_player_stats(league.stats())
    metrics_df = marts.aggregate_team_week_metrics(stats_df)
    insights_df = marts.build_team_week_insights(marts.side_totals(stats_df))
    assert metrics_df.schema.toNullable() == METRICS.schema
    assert insights_df.schema.toNullable() == INSIGHTS.schema
    assert (
        marts.compute_rolling_volatility(metrics_df).schema.toNullable()
        == VOLATILITY.schema
    )


def test_top_player_can_have_zero_yards():
    players = [("p1", -4, 0), ("p3", 0, 0), ("p2", 0, 0)]
    feed_marts = make_feed_marts(*[(2025, 1, "A", "B", *player) for player in players])
    assert collect_sorted_rows(
        feed_marts.insights(), "team_total_yards", "top_player_id"
    ) == [(-4, "p2")]


def test_null_opponent_row_counts_for_top_player_but_not_team_total():
    feed_marts = make_feed_marts(
        (2025, 1, "A", "B", "p1", 100, 0), (2025, 1, "A", None, "p2", 500, 0)
    )
    columns = ["team_total_yards", "top_player_id", "top_player_share"]
    assert collect_sorted_rows(feed_marts.insights(), *columns) == [(100, "p2", 5.0)]


def test_original_and_revised_rows_are_both_counted():
    insights_df = make_feed_marts(
        (2025, 1, "A", "B", "p1", 10, 0), (2025, 1, "A", "B", "p1", 20, 0)
    ).insights()
    assert collect_sorted_rows(insights_df, "team_total_yards", "top_player_yards") == [
        (30, 20)
    ]


def test_top_player_ties_break_by_smallest_id_with_nulls_last():
    tied_rows = [
        (2025, 1, "A", "B", player_id, -1, 0) for player_id in (None, "p2", "p10")
    ]
    assert collect_sorted_rows(
        make_feed_marts(*tied_rows).top_players(), "top_player_id", "top_player_yards"
    ) == [("p10", -1)]


def test_volatility_skips_bye_weeks_and_resets_each_season():
    totals = [
        (2024, 1, 300),
        (2024, 2, 320),
        (2024, 4, 340),
        (2025, 1, 7),
        (2025, 2, 7),
    ]
    rows = [(season, week, "A", "B", "p1", yards, 0) for season, week, yards in totals]
    volatility = collect_sorted_rows(
        make_feed_marts(*rows).volatility(), "season", "week", "rolling_std_total_yards"
    )
    assert [value for *_, value in volatility] == [
        None,
        pytest.approx(200**0.5),
        20,
        None,
        0,
    ]


def test_join_marts_does_not_fan_out_two_games_in_one_week():
    feed_marts = make_feed_marts(
        (2025, 1, "A", "C", "p1", 30, 0), (2025, 1, "A", "B", "p1", 10, 0)
    )
    metrics_df = feed_marts.metrics()
    joined_df = marts.join_marts(
        metrics_df, feed_marts.insights(), marts.compute_rolling_volatility(metrics_df)
    )
    assert collect_sorted_rows(
        joined_df, "opponent", "top_player_share", "rolling_std_total_yards"
    ) == [
        ("B", 3.0, None),
        ("C", 1.0, pytest.approx(200**0.5)),
    ]


def test_dependency_threshold_is_configurable():
    feed_marts = FeedMarts(
        conform_player_stats(league.stats()), Thresholds(high_dependency=0.7)
    )
    flagged_df = feed_marts.insights().filter("high_dependency_flag")
    assert collect_sorted_rows(flagged_df, "week", "team") == [(1, "AAA"), (3, "AAA")]


def test_feed_metrics_match_aggregation_of_deduplicated_stats(spark, odd_feeds):
    stats_df = read_table(spark, odd_feeds, "player_stats")
    duplicated_df = stats_df.union(stats_df).repartition(7)
    expected_df = marts.aggregate_team_week_metrics(normalize_player_stats(stats_df))
    assert_same_rows(FeedMarts.of(duplicated_df).metrics(), expected_df)
