"""Check sketch-based estimates against exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import data_folder, connect_duckdb, collect_sorted_rows
from yardmart.analysis.sketches import (
    PERCENTILES,
    QUANTILE_METRICS,
    running_player_counts,
    weekly_player_sketches,
)
from yardmart.queries import estimates
from yardmart.queries.marts import MART_SQL


@pytest.fixture(params=["odd", "sf0.01"])
def feeds(request, odd_feeds):
    return odd_feeds if request.param == "odd" else data_folder(request.param)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, feeds):
    mart_pdf = connect_duckdb(feeds).sql(MART_SQL).df()
    quantiles = collect_sorted_rows(estimates.approx_metric_quantiles(spark, feeds))
    assert len(quantiles) == mart_pdf.season.nunique() * len(QUANTILE_METRICS) * len(
        PERCENTILES
    )
    for season, metric, percentile, n, value in quantiles:
        values = sorted(mart_pdf[mart_pdf.season == season][metric].dropna())
        min_rank = bisect_left(values, value - 1e-9) + 1
        max_rank = bisect_right(values, value + 1e-9)
        tolerance = 0.002 * n + 1
        assert n == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance


def test_approx_distinct_player_counts_are_within_tolerance(spark, feeds):
    weekly_players = connect_duckdb(feeds).sql("""
        SELECT season, week, list(DISTINCT player_id) FROM player_stats
        WHERE week BETWEEN 1 AND 18 AND player_id IS NOT NULL
        GROUP BY ALL ORDER BY season, week
    """).fetchall()
    approx_counts = collect_sorted_rows(estimates.approx_distinct_players(spark, feeds))
    assert [row[:2] for row in approx_counts] == [row[:2] for row in weekly_players]
    players_by_season, all_players = {}, set()
    for (season, _, players), row in zip(weekly_players, approx_counts):
        players_by_season.setdefault(season, set()).update(players)
        all_players.update(players)
        assert row[2:] == pytest.approx(
            (len(players), len(players_by_season[season]), len(all_players)), rel=0.03
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    stats_df = spark.range(600_000).selectExpr(
        "int(2023 + id DIV 300000) AS season",
        "1 AS week",
        "string(id % 400000) AS player_id",
    )
    sketches_df = weekly_player_sketches(stats_df)
    assert max(len(row.players) for row in sketches_df.collect()) < 20_000
    approx_counts = collect_sorted_rows(running_player_counts(sketches_df))
    assert approx_counts[-1][2:] == pytest.approx((300_000, 300_000, 400_000), rel=0.03)
