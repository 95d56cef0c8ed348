"""Tests for the ML models: holdout accuracy, data leakage and behavior with little data."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import (
    assert_same_rows,
    data_folder,
    connect_duckdb,
    make_df,
    collect_sorted_rows,
)
from yardmart.analysis.games import played_games
from yardmart.models.game_winner import predict_winners
from yardmart.models.offense_styles import cluster_styles
from yardmart.models.positions import infer_positions
from yardmart.models.yard_forecast import forecast_yards
from yardmart.operators.normalize import normalize_player_stats
from yardmart.queries import estimates
from yardmart.queries.analysis import PLAYED_GAMES_SQL
from yardmart.queries.inputs import build_feed_marts, game_schedule, player_stats
from yardmart.queries.marts import METRICS_SQL

TOTALS_SCHEMA = (
    "season int, week int, team string, opponent string, team_total_yards long"
)
GAMES_SCHEMA = "season int, week int, home_team string, away_team string, home_score int, away_score int"
PROFILES_SCHEMA = (
    "season int, team string, games long, avg_total_yards double, pass_share double"
)


def perturb_from_week_3(df, column):
    return df.withColumn(
        column, expr(f"{column} + if(season = 2025 AND week >= 3, 90, 0)")
    )


def test_forecast_beats_running_team_mean_baseline(spark):
    data_dir = data_folder("sf0.01")
    row_count, baseline_mae = connect_duckdb(data_dir).sql(f"""
        WITH metrics AS ({METRICS_SQL})
        SELECT count(*), avg(abs(team_total_yards - guess))
        FROM (
            SELECT team_total_yards, coalesce(
                avg(team_total_yards) OVER (
                    PARTITION BY team ORDER BY week
                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
                ),
                (SELECT avg(team_total_yards) FROM metrics WHERE season < 2025)
            ) AS guess
            FROM metrics
            WHERE season = 2025
        )
    """).fetchall()[0]
    forecasts = estimates.forecast_team_yards(spark, data_dir).toPandas()
    assert len(forecasts) == row_count
    assert (
        np.abs(forecasts.actual_yards - forecasts.predicted_yards).values.mean()
        < baseline_mae
    )


def test_forecast_has_no_target_leakage(spark, odd_feeds):
    metrics_df = build_feed_marts(spark, odd_feeds).yards()
    original_df, perturbed_df = (
        forecast_yards(totals_df, 2025).drop("actual_yards")
        for totals_df in (
            metrics_df,
            perturb_from_week_3(metrics_df, "team_total_yards"),
        )
    )
    assert_same_rows(original_df.where("week <= 3"), perturbed_df.where("week <= 3"))
    assert collect_sorted_rows(original_df.where("week > 3")) != collect_sorted_rows(
        perturbed_df.where("week > 3")
    )


@pytest.mark.parametrize("history", [[], [(2024, 1, "A", "B", 100)]])
def test_forecasts_are_finite_with_little_or_no_history(history):
    totals_df = make_df(
        TOTALS_SCHEMA, [*history, (2025, 1, "NEW", "B", 50), (2025, 2, "NEW", "C", 70)]
    )
    forecasts = collect_sorted_rows(forecast_yards(totals_df, 2025), "predicted_yards")
    assert len(forecasts) == 2 and np.isfinite(forecasts).all()


def test_win_probability_beats_home_win_rate_baseline(spark):
    data_dir = data_folder("sf0.01")
    sql = f"""
        SELECT avg((home_score > away_score)::INT) FILTER (season < 2025), count_if(season = 2025)
        FROM ({PLAYED_GAMES_SQL})
    """
    home_win_rate, game_count = connect_duckdb(data_dir).sql(sql).fetchall()[0]
    predictions = estimates.predict_game_winner(spark, data_dir).toPandas()
    labels = predictions.home_won.values
    probabilities = predictions.home_win_probability.values
    assert (
        len(predictions) == game_count
        and ((probabilities > 0) & (probabilities < 1)).all()
    )
    assert ((labels - probabilities) ** 2).mean() <= 0.98 * (
        (labels - home_win_rate) ** 2
    ).mean()


def test_win_probability_has_no_target_leakage(spark, odd_feeds):
    games_df = played_games(game_schedule(spark, odd_feeds))
    metrics_df = build_feed_marts(spark, odd_feeds).yards()
    original_df = predict_winners(games_df, metrics_df, 2025).drop("home_won")
    perturbed_df = predict_winners(
        perturb_from_week_3(games_df, "home_score"),
        perturb_from_week_3(metrics_df, "team_total_yards"),
        2025,
    ).drop("home_won")
    assert_same_rows(original_df.where("week <= 3"), perturbed_df.where("week <= 3"))
    assert collect_sorted_rows(original_df.where("week > 3")) != collect_sorted_rows(
        perturbed_df.where("week > 3")
    )


@pytest.mark.parametrize(
    "scores, chance", [([], 0.5), ([(7, 0)], 1.0), ([(7, 7)], 0.0)]
)
def test_win_probability_handles_single_class_or_empty_history(scores, chance):
    history = [(2024, 1, "A", "B", *score) for score in scores]
    games_df = make_df(GAMES_SCHEMA, [*history, (2025, 1, "NEW", "B", 3, 3)])
    predictions_df = predict_winners(games_df, make_df(TOTALS_SCHEMA, []), 2025)
    assert collect_sorted_rows(predictions_df, "home_won", "home_win_probability") == [
        (False, chance)
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_clusters_are_compact_and_points_are_assigned_to_nearest_centroid(spark, scale):
    clustered = estimates.cluster_offense_styles(spark, data_folder(scale)).toPandas()
    features = ["avg_total_yards", "pass_share"]
    centroids = clustered.groupby("style")[features].mean()
    np.testing.assert_allclose(
        clustered[["center_total_yards", "center_pass_share"]],
        centroids.loc[clustered["style"]],
    )
    feature_std = clustered[features].values.std(axis=0)
    offsets = (clustered[features].values[:, None] - centroids.values) / feature_std
    sq_distances = (offsets**2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(clustered)), clustered["style"] - 1
    ]
    assert list(centroids.index) == [1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.mean() <= 0.45 * len(features)


@pytest.mark.parametrize(
    "yards, styles",
    [
        ([], 0),
        ([300.1] * 7, 1),
        ([1.0, 2.0, 2.0], 2),
        ([0.0] * 200 + [1e-6, 2e-6, 500.0], 4),
    ],
)
def test_cluster_count_is_reduced_only_with_too_few_distinct_points(yards, styles):
    profiles = [(2025, f"t{i}", 9, value, 0.6) for i, value in enumerate(yards)]
    ineligible_profiles = [(2025, "FEW", 4, 90.0, 0.1), (2025, "NONE", 9, 0.0, None)]
    assignments = collect_sorted_rows(
        cluster_styles(make_df(PROFILES_SCHEMA, profiles + ineligible_profiles)),
        "style",
    )
    assert len(assignments) == len(yards)
    assert set(assignments) == {(style,) for style in range(1, styles + 1)}


def test_position_inference_beats_majority_class_baseline(spark):
    players = estimates.infer_player_position(spark, data_folder("sf0.01")).toPandas()
    labeled = players.dropna(subset="listed_position")
    majority_rate = labeled.listed_position.value_counts(normalize=True).max()
    assert players.player_id.is_unique and players.predicted_position.notna().all()
    assert (
        labeled.listed_position == labeled.predicted_position
    ).mean() >= majority_rate + 0.25


def test_position_inference_ignores_listed_position(spark, odd_feeds):
    stats_df = normalize_player_stats(player_stats(spark, odd_feeds))
    masked_df = stats_df.withColumn(
        "position", expr("if(season < 2025, position, NULL)")
    )
    original_df, perturbed_df = (
        infer_positions(df, 2025) for df in (stats_df, masked_df)
    )
    assert_same_rows(
        original_df.drop("listed_position"), perturbed_df.drop("listed_position")
    )


@pytest.mark.parametrize("earlier", [None, "K"])
def test_only_positions_seen_in_training_are_inferred(earlier):
    rows = [(2024, 1, "p1", earlier), (2025, 1, "p1", "WR"), (2025, 2, "p1", "QB")]
    stats_df = make_df("season int, week int, player_id string, position string", rows)
    assert collect_sorted_rows(
        infer_positions(normalize_player_stats(stats_df), 2025)
    ) == [("p1", "QB", earlier)]


def test_infers_rarest_position_with_high_cardinality_labels():
    rows = [(2024, 1, f"p{i}", f"P{i // 2}", 0) for i in range(2400)]
    rows += [(2024, 1, "passer", "QB", 300), (2025, 1, "new", None, 300)]
    schema = (
        "season int, week int, player_id string, position string, passing_yards int"
    )
    stats_df = normalize_player_stats(make_df(schema, rows))
    assert collect_sorted_rows(infer_positions(stats_df, 2025)) == [("new", None, "QB")]
