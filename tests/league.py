"""Synthetic league data for three teams over three weeks, small enough to verify by hand.

Week 1 has a row that becomes a duplicate after casting, and one with a null opponent. Week 2 has a
tie for the top player, a zero-yard total and a bye. Week 3 triggers all four insight rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tests.support import make_df

SEASON = 2025

STATS_SCHEMA = (
    "season int, week int, recent_team string, opponent_team string, player_id string, "
    "player_display_name string, passing_yards string, rushing_yards string, receiving_yards string"
)
STATS_ROWS = [
    (SEASON, 1, "AAA", "BBB", "a1", "Ada", "200", "10", "0"),
    (SEASON, 1, "AAA", "BBB", "a1", "Ada", "200", "10.7", "0"),
    (SEASON, 1, "AAA", "BBB", "a2", "Abe", "junk", "90", "200"),
    (SEASON, 1, "AAA", None, "a3", "Ari", "0", "30", "0"),
    (SEASON, 1, "BBB", "AAA", "b1", "Bo", "250", "0", "0"),
    (SEASON, 1, "BBB", "AAA", "b2", "Bea", "0", "150", "250"),
    (SEASON, 2, "AAA", "CCC", "a1", "Ada", "160", "0", "0"),
    (SEASON, 2, "AAA", "CCC", "a2", "Abe", "0", "160", "160"),
    (SEASON, 2, "CCC", "AAA", "c1", "Cy", "5", "-5", "0"),
    (SEASON, 3, "AAA", "BBB", "a1", "Ada", "248", "22", "0"),
    (SEASON, 3, "AAA", "BBB", "a2", "Abe", "0", "40", "248"),
    (SEASON, 3, "BBB", "AAA", "b1", "Bo", "90", "0", "0"),
    (SEASON, 3, "BBB", "AAA", "b2", "Bea", "0", "60", "90"),
    (SEASON, 3, "BBB", "AAA", "b3", "Bix", "0", "50", "0"),
]

WEEK_3_REPORT = """\
# Weekly Insights Report
Season: **2025** | Week: **03**

## Top 5 Offenses (Total Yards)

- **AAA** vs BBB: 310 yards
- **BBB** vs AAA: 200 yards

## Insight Bullets

- **AAA** had high dependency vs BBB (87% of offense via Ada).
- **AAA** was pass-heavy vs BBB (pass share 80%).
- **BBB** leaned run-heavy vs AAA (pass share 45%).

## Offensive Tendencies (Pass Share)

### Most Pass-Heavy
- **AAA** vs BBB: 0.80
- **BBB** vs AAA: 0.45

### Most Run-Heavy
- **BBB** vs AAA: 0.45
- **AAA** vs BBB: 0.80

## Dependency Risk (Top Player Share)

- **AAA** vs BBB: 0.87 (Ada — 270 of 310 yards)
- **BBB** vs AAA: 0.45 (Bo — 90 of 200 yards)

## Consistency (Rolling 3-Week StdDev of Total Yards)

- **AAA** vs BBB: 10.0
- **BBB** vs AAA: 141.4"""


def stats() -> DataFrame:
    return make_df(STATS_SCHEMA, STATS_ROWS)


def schedule() -> DataFrame:
    return make_df(
        "season int, week int, gameday string, home_team string, away_team string",
        [
            (SEASON, 1, "2025-09-07", "AAA", "BBB"),
            (SEASON, 2, "2025-09-14", "CCC", "AAA"),
            (SEASON, 3, "2025-09-21", "BBB", "AAA"),
        ],
    )
