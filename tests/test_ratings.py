"""Check iterative ratings and connected components against brute-force reference results."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.support import connect_duckdb, make_df, collect_sorted_rows
from yardmart.models import adjusted_yards
from yardmart.models.adjusted_yards import opponent_adjusted_yards
from yardmart.models.team_groups import find_connected_components
from yardmart.queries import estimates
from yardmart.queries.analysis import PLAYED_GAMES_SQL
from yardmart.queries.marts import METRICS_SQL

GAME_TOTALS_SCHEMA = "season int, team string, opponent string, team_total_yards long"


def assert_close(result_df, expected, num_key_cols):
    actual = {
        row[:num_key_cols]: row[num_key_cols:] for row in collect_sorted_rows(result_df)
    }
    assert actual.keys() == expected.keys()
    for key, values in expected.items():
        assert actual[key] == pytest.approx(values, rel=0, abs=1e-6), key


def reference_ridge_ratings(games, penalty=3.0):
    ratings = {}
    for season in {game[0] for game in games}:
        rows = [game[1:] for game in games if game[0] == season]
        teams = sorted({code for row in rows for code in row[:2]})
        design = np.zeros((len(rows), 2 * len(teams)))
        for i, (team, opponent, _) in enumerate(rows):
            design[i, [teams.index(team), len(teams) + teams.index(opponent)]] = 1
        totals = np.array([total for *_, total in rows])
        gram = design.T @ design + penalty * np.eye(design.shape[1])
        solution = totals.mean() + np.linalg.solve(
            gram, design.T @ (totals - totals.mean())
        )
        for i, team in enumerate(teams):
            ratings[season, team] = (solution[i], solution[len(teams) + i])
    return ratings


def reference_elo_history(games):
    ratings, history = defaultdict(lambda: 1500.0), {}
    for season, week in sorted({game[:2] for game in games}):
        deltas = defaultdict(float)
        for home, away, home_score, away_score in (
            g[2:] for g in games if g[:2] == (season, week)
        ):
            expected = 1 / (
                1 + 10 ** ((ratings[season, away] - ratings[season, home]) / 400)
            )
            delta = 20 * ((np.sign(home_score - away_score) + 1) / 2 - expected)
            deltas[home] += delta
            deltas[away] -= delta
        for team, delta in deltas.items():
            history[season, week, team] = (
                ratings[season, team],
                ratings[season, team] + delta,
            )
            ratings[season, team] += delta
    return history


def test_adjusted_yards_match_ridge_regression_solution(spark, odd_feeds):
    query = f"SELECT season, team, opponent, team_total_yards FROM ({METRICS_SQL})"
    games = connect_duckdb(odd_feeds).sql(query).fetchall()
    assert_close(
        estimates.opponent_adjusted_yards(spark, odd_feeds),
        reference_ridge_ratings(games),
        2,
    )


def test_adjusted_yards_handle_skewed_team_key(monkeypatch):
    monkeypatch.setattr(adjusted_yards, "_TERMS_PER_LANE", 20)
    rng = random.Random(4)
    games = [(2025, "LONE", "ONLY_DEFENDS", 50)]
    for i in range(150):
        team, neighbour = f"t{i}", f"t{i + 1}"
        for matchup in [
            ("HUB", team),
            (team, "HUB"),
            (team, neighbour),
            (team, neighbour),
        ]:
            games.append((2025, *matchup, rng.randrange(500)))
    ratings_df = opponent_adjusted_yards(make_df(GAME_TOTALS_SCHEMA, games), penalty=2)
    assert_close(ratings_df, reference_ridge_ratings(games, penalty=2), 2)


def test_offense_ratings_converge_when_defense_ratings_are_constant():
    games = [(2025, "A", "C", 100), (2025, "B", "C", 500)] * 6
    assert_close(
        opponent_adjusted_yards(make_df(GAME_TOTALS_SCHEMA, games)),
        reference_ridge_ratings(games),
        2,
    )


def test_raises_when_ratings_do_not_converge():
    games_df = make_df(
        GAME_TOTALS_SCHEMA,
        [(2025, "A", "B", 100)] * 200 + [(2025, "B", "A", 400)] * 200,
    )
    with pytest.raises(RuntimeError, match="still moving"):
        opponent_adjusted_yards(games_df, max_sweeps=1)


def test_elo_matches_reference_implementation(spark, odd_feeds):
    games = connect_duckdb(odd_feeds).sql(PLAYED_GAMES_SQL).fetchall()
    assert_close(
        estimates.team_elo_ratings(spark, odd_feeds), reference_elo_history(games), 3
    )


def test_long_chain_of_games_forms_one_connected_component():
    team_codes = [f"t{i:03d}" for i in range(300)]
    random.Random(6).shuffle(team_codes)
    games = [(2025, 1, home, away) for home, away in zip(team_codes, team_codes[1:])]
    games += [
        (2025, 2, "SELF", "SELF"),
        (2025, 19, "SELF", "t000"),
        (2025, 2, "HALF", None),
    ]
    games += [(2024, 1, "t005", "t007")]
    schedule_df = make_df(
        "season int, week int, home_team string, away_team string", games
    )
    assert collect_sorted_rows(find_connected_components(schedule_df)) == [
        (2024, "t005", "t005", 2),
        (2024, "t007", "t005", 2),
        (2025, "SELF", "SELF", 1),
        *[(2025, code, "t000", 300) for code in sorted(team_codes)],
    ]
