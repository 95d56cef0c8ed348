"""Small test feeds made up mostly of edge cases.

Values are sampled from short lists, so ties, zero totals, duplicates and key collisions are common.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from yardmart.model import MEASURES

STATS_SCHEMA = (
    "player_id string, player_name string, player_display_name string, position string, "
    "season int, week int, season_type string, game_id string, team string, opponent_team string, "
    + "".join(f"{name} int, " for name in MEASURES)
    + "note string, published_at timestamp_ntz"
)
RELOAD_STATS_SCHEMA = f"request_id bigint, {STATS_SCHEMA}"
SCHEDULE_SCHEMA = (
    "game_id string, season int, week int, gameday string, away_team string, away_score int, "
    "home_team string, home_score int, stadium string"
)
REQUESTS_SCHEMA = "request_id bigint, requested_at timestamp_ntz, season int, first_week int, last_week int"
FILES_SCHEMA = "file_id bigint, season int, content string"

# Synthetic codes, names and malformed values.
_TEAMS = [
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "FFF",
    "GGG",
    "aaa",
    "BBB ",
    "",
    "Ωμ",
    "𝒜",
    None,
]
_PLAYERS = ["p1", "p2", "p3", "p10", "P1", "", None]
_NAMES = [
    "Ada Quill",
    "ADA QUILL",
    " Bo ",
    'Cy "Q", Jr.',
    "Zoé",
    "Zoe\u0301",
    "100%s *x*",
    None,
]
_WEEKS = [1, 1, 2, 2, 3, 3, 3, 4, 6, 17, 0, 19, None]
_YARDS = [0, 0, None, 5, -5, 10, 15, 25, 45, 55, 200]
_NUMERIC_STRINGS = [
    "0",
    "7",
    "12.0",
    "-3.8",
    " 7 ",
    "+5",
    "140e-1",
    ".5",
    "9.",
    "1E2",
    "-0.2",
]
_INVALID_NUMERIC_STRINGS = [
    "1,050",
    "12 yds",
    "NaN",
    "inf",
    "--",
    "",
    "5d",
    "\t4",
    "٣",
    "1e",
    ".",
    None,
]
_GAMEDAYS = [
    "2025-09-05",
    "2025-09-09",
    "2025-02-30",
    "2025-9-7",
    "09/07/2025",
    "TBD",
    "",
    None,
]
_AMOUNTS = [1.9, 7.0, -7.5, 20.0, 0.0, None, float("nan"), float("-inf"), 1e12]
_ARCHIVE_MEASURES = [
    "passing_yards",
    "passing_tds",
    "carries",
    "rushing_yards",
    "rushing_tds",
    "receptions",
    "receiving_yards",
]
_HEADERS = [
    [
        "week",
        "game_id",
        "team",
        "opponent_team",
        "player_id",
        "player_name",
        "position",
        *MEASURES,
    ],
    [
        "player_name",
        "player_display_name",
        "recent_team",
        "team",
        "opponent",
        "season",
        "week",
    ],
    [
        "team",
        "recent_team",
        "week",
        "player_id",
        "rushing_yards",
        "rushing_yards",
        "carries",
    ],
    ["Week", "team", "passing_yards"],
]


def generate_player_lines(
    rng: random.Random, count: int, seasons=(2022, 2024, 2025)
) -> list[dict]:
    """Generate random raw stat rows, then append exact duplicates and republished rows."""
    rows = [
        {
            "player_id": rng.choice(_PLAYERS),
            "player_name": rng.choice(_NAMES),
            "player_display_name": rng.choice(_NAMES),
            "position": rng.choice(["QB", "RB", "qb", None]),
            "season": rng.choice(seasons),
            "week": rng.choice(_WEEKS),
            "game_id": rng.choice(["g1", None]),
            "team": rng.choice(_TEAMS),
            "opponent_team": rng.choice(["AAA", "BBB", "CCC", None]),
            **{name: rng.choice(_YARDS) for name in MEASURES},
            "published_at": _random_timestamp(rng),
        }
        for _ in range(count)
    ]
    republished_rows = [
        {
            **row,
            "player_name": None,
            "note": "again",
            "published_at": _random_timestamp(rng),
        }
        for row in rng.sample(rows, count // 5)
    ]
    return _with_duplicates(rng, rows) + republished_rows


def generate_schedule_rows(rng: random.Random, count: int) -> list[dict]:
    """Generate random schedule rows, with null game IDs in week 2 and some conflicting scores."""
    rows = []
    for _ in range(count):
        week = rng.choice([*_WEEKS, 18])
        rows.append(
            {
                "game_id": None if week == 2 else rng.choice(["g1", "g2", "", None]),
                "season": rng.choice([2023, 2024, 2025]),
                "week": week,
                "gameday": rng.choice(_GAMEDAYS),
                "away_team": rng.choice(["AAA", "BBB", "CCC", None]),
                "home_team": rng.choice(_TEAMS[:6] + _TEAMS[-3:]),
                "away_score": rng.choice([0, 7, 7, 21, None]),
                "home_score": rng.choice([0, 7, 7, 21, None]),
                "stadium": rng.choice(["North", "South"]),
            }
        )
    return _with_duplicates(rng, rows)


def reload_requests() -> list[tuple]:
    """Return requests covering overlaps, tied timestamps, invalid ranges and an unplayed season."""
    early = datetime(2026, 4, 1)
    late = datetime(2026, 4, 2)
    return [
        (1, late, 2025, 2, 3),
        (2, early, 2025, 3, 3),
        (3, late, 2025, 2, 2),
        (4, early, 2024, 1, 1),
        (5, late, 2024, 6, 2),
        (6, late, 2024, 0, 2),
        (7, late, 2025, 17, 19),
        (8, late, 2025, 1, None),
        (9, late, 2026, 1, 1),
    ]


def generate_reload_lines(rng: random.Random) -> list[dict]:
    """Generate rows for valid, superseded and invalid requests, mostly for unrequested weeks."""
    return [
        {"request_id": request_id, **row}
        for request_id in (1, 2, 3, 6, 7)
        for row in generate_player_lines(rng, 60, seasons=(2024, 2025, 2025))
    ]


def write_edge_case_feeds(output_dir: Path, seed: int = 7) -> None:
    """Write every feed as a Parquet file."""
    rng = random.Random(seed)
    feeds = {
        "player_stats": (STATS_SCHEMA, generate_player_lines(rng, 900)),
        "game_schedule": (SCHEDULE_SCHEMA, generate_schedule_rows(rng, 400)),
        "reload_requests": (REQUESTS_SCHEMA, reload_requests()),
        "reload_stats": (RELOAD_STATS_SCHEMA, generate_reload_lines(rng)),
        "archive_stats": _generate_archive_stats(rng),
        "archive_schedule": _generate_archive_schedule(rng),
        "stat_files": (FILES_SCHEMA, _generate_stat_files(rng)),
        "events": _generate_events(rng),
        "lineitem": _generate_line_items(rng),
        "supplier": (
            "s_suppkey bigint, s_nationkey int",
            [(1, 0), (2, 0), (3, 1), (4, None)],
        ),
    }
    for name, (schema, rows) in feeds.items():
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")


def _with_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.sample(rows, len(rows) // 5)


def _random_timestamp(rng: random.Random, days: int = 12) -> datetime | None:
    timestamp = datetime(2025, 9, 5) + timedelta(hours=12 * rng.randrange(2 * days))
    return timestamp if rng.random() > 0.1 else None


def _random_numeric_string(rng: random.Random) -> str | None:
    return rng.choice(2 * _NUMERIC_STRINGS + _INVALID_NUMERIC_STRINGS)


def _generate_archive_stats(rng: random.Random) -> tuple[str, list]:
    schema = (
        "player_id string, player_name string, recent_team string, season int, week int, "
        "team string, opponent string, "
        + ", ".join(f"{name} string" for name in _ARCHIVE_MEASURES)
    )
    choices = [
        _PLAYERS,
        _NAMES,
        _TEAMS,
        [2021, 2022],
        [5, *_WEEKS],
        _TEAMS,
        _TEAMS[-3:],
    ]
    rows = [
        [
            *map(rng.choice, choices),
            *[_random_numeric_string(rng) for _ in _ARCHIVE_MEASURES],
        ]
        for _ in range(300)
    ]
    return schema, _with_duplicates(rng, rows)


def _generate_archive_schedule(rng: random.Random) -> tuple[str, list]:
    choices = [
        [2021, 2023],
        [date(2021, 9, 5), date(2021, 10, 3), None],
        _TEAMS[-3:],
        _TEAMS[-2:],
    ]
    rows = [list(map(rng.choice, choices)) for _ in range(30)]
    return "season int, game_date date, home_team string, away_team string", rows


def _generate_stat_files(rng: random.Random) -> list[tuple]:
    contents = [
        None,
        "",
        "\ufeff\r\n\n",
        "week,team",
        "<html>Try again, later</html>\nplease",
    ]
    contents += [_generate_csv_content(rng, header) for header in 4 * _HEADERS]
    return [
        (file_id, rng.choice([2020, 2021]), text)
        for file_id, text in enumerate(contents)
    ]


def _generate_csv_content(rng: random.Random, header: list[str]) -> str:
    def random_value(column: str) -> object:
        if column == "week":
            return rng.choice(
                ["1", "2", "07", "18", "19", "0", " 3", "3.0", "+4", None]
            )
        if column in MEASURES:
            return _random_numeric_string(rng)
        return rng.choice(
            _NAMES if "name" in column else _PLAYERS if "id" in column else _TEAMS
        )

    records = [[random_value(column) for column in header] for _ in range(12)]
    records += [records[0], header, [], records[1][:-1], [*records[2], "extra"]]
    rng.shuffle(records)
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerows([header, *records])
    return rng.choice(["", "\ufeff", "\n"]) + buffer.getvalue().rstrip(
        rng.choice(["", "\r\n"])
    )


def _generate_events(rng: random.Random) -> tuple[str, list]:
    choices = [[1, 2, 3, None], ["click", "Click", None], _AMOUNTS]
    rows = [
        [i // 2, _random_timestamp(rng, 40), *map(rng.choice, choices)]
        for i in range(400)
    ]
    schema = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double"
    return schema, _with_duplicates(rng, rows)


def _generate_line_items(rng: random.Random) -> tuple[str, list]:
    choices = [[1, 2, 3, 4, 99, None], _AMOUNTS, ["R", "r", "N", None]]
    rows = [
        [i // 3, *map(rng.choice, choices), _random_timestamp(rng, 400)]
        for i in range(250)
    ]
    schema = (
        "l_orderkey bigint, l_suppkey bigint, l_quantity double, l_returnflag string, "
        "l_shipdate timestamp_ntz"
    )
    return schema, _with_duplicates(rng, rows)
