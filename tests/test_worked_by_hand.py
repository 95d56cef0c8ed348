"""Edge-case tests for audits and summaries, using small inputs and hand-computed results."""

from datetime import date, datetime
from math import sqrt

import pyarrow.parquet as pq
import pytest

from tests.odd_feeds import (
    RELOAD_STATS_SCHEMA,
    REQUESTS_SCHEMA,
    SCHEDULE_SCHEMA,
    STATS_SCHEMA,
)
from tests.support import make_arrow_table, collect_sorted_rows
from yardmart.queries import analysis, audits, domains, ingestion, reloads

SCHEMAS = {
    "player_stats": STATS_SCHEMA,
    "game_schedule": SCHEDULE_SCHEMA,
    "reload_requests": REQUESTS_SCHEMA,
    "reload_stats": RELOAD_STATS_SCHEMA,
    "events": "event_id long, ts timestamp_ntz, user_id long, event_type string, value double",
    "lineitem": "l_suppkey long, l_quantity double, l_returnflag string, l_shipdate timestamp_ntz",
    "supplier": "s_suppkey long, s_nationkey int",
}


def line(
    week, team, opponent, passing_yards=0, rushing_yards=0, player="p1", **overrides
):
    team_game = {"season": 2025, "week": week, "team": team, "opponent_team": opponent}
    yards = {"passing_yards": passing_yards, "rushing_yards": rushing_yards}
    return {**team_game, **yards, "player_id": player, **overrides}


def make_game(week, home, away, home_score=None, away_score=None, **overrides):
    game_key = {"season": 2025, "week": week, "home_team": home, "away_team": away}
    return {**game_key, "home_score": home_score, "away_score": away_score, **overrides}


def september_datetime(day, *time_parts):
    return datetime(2025, 9, day, *time_parts)


def roughly(value):
    return pytest.approx(value) if isinstance(value, float) else value


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, **tables):
        for name, rows in tables.items():
            pq.write_table(
                make_arrow_table(SCHEMAS[name], rows), tmp_path / f"{name}.parquet"
            )
        return [
            tuple(map(roughly, row))
            for row in collect_sorted_rows(query(spark, str(tmp_path)))
        ]

    return run_query


def test_row_is_late_if_first_published_on_or_after_load_date(answer):
    game_days = [
        (1, "2025-09-05"),
        (1, "2025-09-07"),
        (1, "2025-09-31"),
        (2, "2025-09-14"),
        (3, "TBD"),
    ]
    stats = [
        line(1, "A", "B", 1, published_at=september_datetime(8, 23, 59, 59)),
        line(1, "A", "B", 1, published_at=september_datetime(20)),
        line(1, "A", "B", 20, published_at=september_datetime(9)),
        line(1, "A", "B", 20),
        line(1, None, "B", 0, 300, published_at=september_datetime(10)),
        line(1, "C", "B", 4000),
        line(3, "A", "B", 5, published_at=september_datetime(30)),
    ]
    schedule = [make_game(week, "A", "B", gameday=day) for week, day in game_days]
    assert answer(
        audits.late_line_audit, player_stats=stats, game_schedule=schedule
    ) == [
        (2025, 1, date(2025, 9, 9), 4, 2, 1, 320),
        (2025, 2, date(2025, 9, 16), 0, 0, 0, 0),
    ]


def test_row_count_audit_counts_each_raw_row_once(answer):
    stats = [
        line(1, "A", "B", 10, 0),
        line(1, "A", "B", 10, None),
        line(1, "A", "B", 11, 1),
    ]
    stats += [
        line(1, "A", None, 0, 7),
        *(line(week, "A", "B") for week in (19, 19, None)),
    ]
    assert answer(audits.load_accounting, player_stats=stats) == [
        (2025, None, 1, 1, 0, 0, 0, 0, 0),
        (2025, 1, 4, 0, 1, 1, 2, 7, 22),
        (2025, 19, 2, 2, 0, 0, 0, 0, 0),
    ]


def test_correction_affects_volatility_of_next_two_games_only(answer):
    assert answer(
        reloads.reload_impact,
        player_stats=[
            *(line(week, "A", "B", 10) for week in range(1, 5)),
            line(1, "C", "D", 5),
        ],
        reload_requests=[(7, september_datetime(1), 2025, 1, 1)],
        reload_stats=[
            line(1, "A", "B", 16, request_id=7),
            line(1, "E", "F", 2, request_id=7),
        ],
    ) == [
        (2025, 1, "A", "B", "changed", 10, 16, None, None),
        (2025, 1, "C", "D", "removed", 5, None, None, None),
        (2025, 1, "E", "F", "added", None, 2, None, None),
        (2025, 2, "A", "B", "volatility_only", 10, 10, 0, sqrt(18)),
        (2025, 3, "A", "B", "volatility_only", 10, 10, 0, sqrt(12)),
    ]


def test_standings_count_each_played_game_once(answer):
    schedule = [
        make_game(1, "A", "B", 7, 30),
        make_game(1, "A", "B", 10, 3),
        make_game(2, "B", "A", 5, 5),
    ]
    schedule += [
        make_game(3, "A", "B", 9),
        make_game(4, "A", "A", 1, 0),
        make_game(19, "A", "B", 0, 1),
    ]
    stats = [line(1, "A", "B", 100), line(9, "A", "Z", 0, 50)]
    assert answer(
        analysis.season_standings, game_schedule=schedule, player_stats=stats
    ) == [
        (2025, "A", 1, 0, 1, 15, 8, 0.75, 75),
        (2025, "B", 0, 1, 1, 8, 15, 0.25, None),
    ]


def test_season_to_date_ranking_forward_fills_byes_and_breaks_ties_by_team_code(answer):
    stats = [line(1, "B", "X", 30), line(1, "C", "X", 10), line(3, "C", "X", 70)]
    stats += [line(3, "A", "X", 30)]
    assert answer(analysis.season_to_date_ranking, player_stats=stats) == [
        (2025, 1, "B", 1, 30, 1, None),
        (2025, 1, "C", 1, 10, 2, None),
        (2025, 2, "B", 1, 30, 1, 0),
        (2025, 2, "C", 1, 10, 2, 0),
        (2025, 3, "A", 1, 30, 2, None),
        (2025, 3, "B", 1, 30, 3, -2),
        (2025, 3, "C", 2, 40, 1, 1),
    ]


def test_yards_allowed_baseline_uses_opponent_yards_against_other_defenses(answer):
    stats = [line(1, "A", "D", 10, 2), line(2, "A", "D", 20, 4), line(3, "A", "E", 60)]
    stats += [line(1, "B", "D", 0, 9), line(1, "C", "d", 1)]
    assert answer(analysis.defense_yards_allowed, player_stats=stats) == [
        (2025, "D", 3, 30, 15, 15, 60),
        (2025, "E", 1, 60, 0, 60, 18),
        (2025, "d", 1, 1, 0, 1, None),
    ]


def test_season_profile_compares_only_consecutive_seasons(answer):
    stats = [line(1, "A", "B", 5, -5, season=2022), line(1, "A", "B", 20, season=2024)]
    stats += [
        line(2, "A", "B", 30),
        *(line(5, "A", "B", 0, 10, player) for player in "xyz"),
    ]
    assert answer(analysis.team_season_profile, player_stats=stats) == [
        (2022, "A", 1, 0, None, 0, None, 1, None),
        (2024, "A", 1, 20, 1, 1, None, 1, None),
        (2025, "A", 2, 30, 0.5, 1, 0, 2, 10),
    ]


def test_season_leaders_aggregate_across_teams_and_use_most_frequent_name(answer):
    stats = [
        line(1, "A", "B", 10, 1, "p2", player_display_name="Zed"),
        line(1, None, None, 5, 0, "p2", player_display_name="Zed"),
        line(2, "C", "B", 5, 0, "p2", player_display_name="Abe"),
        line(1, "A", "B", 0, 21, "p10"),
        line(1, "A", "B", 999, 0, None),
    ]
    assert answer(analysis.player_season_leaders, player_stats=stats) == [
        (2025, "passing", 1, "p2", "Zed", 2, 20),
        (2025, "passing", 2, "p10", None, 1, 0),
        (2025, "receiving", 1, "p10", None, 1, 0),
        (2025, "receiving", 2, "p2", "Zed", 2, 0),
        (2025, "rushing", 1, "p10", None, 1, 21),
        (2025, "rushing", 2, "p2", "Zed", 2, 1),
        (2025, "total", 1, "p10", None, 1, 21),
        (2025, "total", 2, "p2", "Zed", 2, 21),
    ]


def test_schedule_stats_reconciliation_requires_exact_key_match(answer):
    assert answer(
        audits.schedule_stats_reconciliation,
        game_schedule=[
            make_game(1, *"AB"),
            make_game(1, *"BA"),
            make_game(1, "C", None),
            make_game(19, *"AB"),
        ],
        player_stats=[line(1, "A", "B", 1), line(1, "A", "b", 2), line(1, "C", "A", 3)],
    ) == [
        (2025, 1, "A", "b", "wrong_opponent", 2),
        (2025, 1, "B", "A", "no_stats", None),
        (2025, 1, "C", "A", "not_scheduled", 3),
    ]


def test_pass_receive_reconciliation_reports_signed_yard_and_touchdown_differences(
    answer,
):
    stats = [
        line(1, "A", "B", 10),
        *[line(1, "A", "B", player="p2", receiving_yards=10)] * 2,
    ]
    stats += [
        line(2, "A", "B", None, receiving_yards=4),
        line(3, "A", "B", passing_tds=1),
    ]
    assert answer(audits.pass_receive_reconciliation, player_stats=stats) == [
        (2025, 2, "A", "B", 0, 4, -4, 0),
        (2025, 3, "A", "B", 0, 0, 0, 1),
    ]


def test_event_log_mart_resets_rolling_metrics_each_month(answer):
    amounts = [
        (1, 2, 9.9),
        (1, 1, 9.0),
        (1, None, 2.0),
        (4, 1, 1e12),
        (4, 2, float("nan")),
    ]
    events = [
        (i, september_datetime(day), user_id, "x", value)
        for i, (day, user_id, value) in enumerate(amounts)
    ]
    events += [
        events[0],
        (8, datetime(2025, 10, 1), None, "x", -3.7),
        (9, None, 1, "x", 5.0),
    ]
    assert answer(domains.event_log_period_mart, events=events) == [
        ("x", date(2025, 9, 1), 20, 1, 9, 0.45, True, None, None),
        ("x", date(2025, 9, 4), 0, 1, 0, None, False, sqrt(200), -20),
        ("x", date(2025, 10, 1), -3, None, None, None, False, None, None),
    ]


def test_shipment_mart_excludes_suppliers_without_nation(answer):
    items = [
        (2, 5.9, "R"),
        (2, 5.9, "R"),
        (1, 5.0, "r"),
        (3, 70.0, "R"),
        (4, 70.0, "R"),
    ]
    december = datetime(2025, 12, 1)
    assert answer(
        domains.shipment_period_mart,
        lineitem=[(*item, september_datetime(1)) for item in items]
        + [(1, None, "R", december)],
        supplier=[(1, 7), (2, 7), (3, None)],
    ) == [
        (7, 2025, 9, 10, 0.5, 1, 0.5, None),
        (7, 2025, 12, 0, None, 1, None, sqrt(50)),
    ]


def test_revisions_exclude_second_games_and_include_reverted_changes(answer):
    stats = [line(1, "A", "B", 100, game_id="g1"), line(1, "A", "C", 30, game_id="g2")]
    for week, history in ((2, [94, 101, 94]), (3, [10, 10, 17])):
        for day, yards in enumerate(history, 1):
            stats.append(
                line(week, "A", "B", yards, published_at=september_datetime(day))
            )
    assert answer(ingestion.player_line_revisions, player_stats=stats) == [
        (
            2025,
            2,
            "A",
            "p1",
            None,
            "B",
            2,
            september_datetime(1),
            september_datetime(3),
            94,
            0,
        ),
        (
            2025,
            3,
            "A",
            "p1",
            None,
            "B",
            2,
            september_datetime(1),
            september_datetime(3),
            10,
            7,
        ),
    ]


def test_team_code_variant_is_reported_when_its_only_row_has_null_opponent(answer):
    stats = [line(1, "A ", None, 86), line(1, "A ", None, 86), line(1, "A", "B", 5)]
    stats += [line(2, "z", "A"), line(3, "z", "A")]
    schedule = [make_game(1, "A", "B")]
    assert answer(
        audits.team_code_variants, player_stats=stats, game_schedule=schedule
    ) == [
        (2025, "A ", "A", 1, 86),
        (2025, "z", None, 2, 0),
    ]
