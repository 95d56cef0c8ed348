"""Check rankings against a Python sort and verify the sample league's leaderboards."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests import league
from tests.support import make_df, collect_sorted_rows
from yardmart.operators import leaderboards
from yardmart.operators.feed_marts import FeedMarts
from yardmart.operators.ranking import rank_all, top_k
from yardmart.runtime import checkpoint, session_settings


@pytest.fixture(scope="module")
def scores():
    """Return a DataFrame skewed toward one week and score, and the expected ranked rows."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice([1, 1, 1, 1, 2, 3]),
            rng.choice([0, 0, 0, rng.randrange(50)]),
            f"t{i}",
        )
        for i in range(3000)
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[0], -row[1], row[2]))
    ranked_rows = [
        (*row, rank)
        for _, week_rows in groupby(sorted_rows, key=lambda row: row[0])
        for rank, row in enumerate(week_rows, start=1)
    ]
    return make_df("week int, score int, team string", rows), sorted(ranked_rows)


def test_rank_all_handles_groups_spanning_partitions(spark, scores):
    df, expected = scores
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = rank_all(df, ["week"], [desc("score"), "team"])
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(
                ranked_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert collect_sorted_rows(ranked_df) == expected
    assert max(partition_sizes) < len(expected) / 4


@pytest.mark.parametrize("k", [1, 10, 1500])
def test_top_k_matches_prefix_of_full_ranking(scores, k):
    df, expected = scores
    top_k_df = top_k(df, ["week"], [desc("score"), "team"], k)
    assert collect_sorted_rows(top_k_df) == [row for row in expected if row[-1] <= k]


@pytest.fixture(scope="module")
def mart():
    return checkpoint(FeedMarts.of(league.stats()).team_weeks())


@pytest.mark.parametrize(
    "leaderboard, first",
    [
        (leaderboards.top_offenses_week, "AAA"),
        (leaderboards.most_consistent_week, "AAA"),
        (leaderboards.most_volatile_week, "BBB"),
        (leaderboards.high_dependency_week, "AAA"),
        (leaderboards.most_balanced_week, "BBB"),
        (leaderboards.one_dimensional_week, "AAA"),
        (leaderboards.top_player_impact_week, "AAA"),
        (leaderboards.summary_pack_week, "AAA"),
    ],
)
def test_weekly_leaderboard_ranks_expected_team_first(mart, leaderboard, first):
    ranked_teams = collect_sorted_rows(
        leaderboard(mart.filter("week = 3")), "rank", "team"
    )
    assert [rank for rank, _ in ranked_teams] == [1, 2]
    assert ranked_teams[0][1] == first


def test_season_leaderboards(mart):
    averages_df = leaderboards.top_offenses_season_avg(mart)
    assert collect_sorted_rows(averages_df, "rank", "team", "avg_total_yards") == [
        (1, "AAA", 310.0),
        (2, "BBB", 300.0),
        (3, "CCC", 0.0),
    ]
    wow_changes_df = leaderboards.biggest_wow_change(mart)
    assert collect_sorted_rows(
        wow_changes_df, "rank", "team", "week", "wow_change"
    ) == [
        (1, "BBB", 3, -200),
        (2, "AAA", 2, 20),
        (3, "AAA", 3, -10),
    ]
