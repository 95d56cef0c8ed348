"""Queries for the weekly report and its sections, covering every week in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardmart.operators import insights, report
from yardmart.plans.refresh import write_reports
from yardmart.queries.inputs import build_feed_marts, create_mart_store
from yardmart.queries.marts import MART_SQL
from yardmart.queries.rankings import WEEKLY_RANK_SQL
from yardmart.runtime import create_scratch_folder
from yardmart.sources.report_files import read_report_files


def report_top_offenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five highest yardage totals per week as Markdown lines."""
    return report.TOP_OFFENSES.top(build_feed_marts(spark, sf_dir).yards())


TOP_OFFENSE_LINES_SQL = f"""
SELECT {WEEKLY_RANK_SQL.format("team_total_yards DESC")}, team, opponent, team_total_yards,
    printf('- **%s** vs %s: %d yards', team, opponent, team_total_yards) AS line
FROM ({MART_SQL})
QUALIFY rank <= 5
"""


def report_pass_heavy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five highest pass shares per week as Markdown lines."""
    return report.PASS_HEAVY.top(build_feed_marts(spark, sf_dir).yards())


PASS_HEAVY_LINES_SQL = f"""
SELECT {WEEKLY_RANK_SQL.format("pass_share DESC")}, team, opponent, pass_share,
    printf('- **%s** vs %s: %.2f', team, opponent, pass_share) AS line
FROM ({MART_SQL})
WHERE pass_share IS NOT NULL
QUALIFY rank <= 5
"""


def report_run_heavy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five lowest pass shares per week as Markdown lines."""
    return report.RUN_HEAVY.top(build_feed_marts(spark, sf_dir).yards())


RUN_HEAVY_LINES_SQL = f"""
SELECT {WEEKLY_RANK_SQL.format("pass_share")}, team, opponent, pass_share,
    printf('- **%s** vs %s: %.2f', team, opponent, pass_share) AS line
FROM ({MART_SQL})
WHERE pass_share IS NOT NULL
QUALIFY rank <= 5
"""


def report_dependency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five highest top-player shares per week as Markdown lines."""
    return report.DEPENDENCY.top(build_feed_marts(spark, sf_dir).insights())


DEPENDENCY_LINES_SQL = f"""
SELECT {WEEKLY_RANK_SQL.format("top_player_share DESC")}, team, opponent,
    top_player_share, top_player_name, top_player_yards, team_total_yards,
    printf(
        '- **%s** vs %s: %.2f (%s — %d of %d yards)', team, opponent, top_player_share,
        coalesce(top_player_name, 'None'), top_player_yards, team_total_yards
    ) AS line
FROM ({MART_SQL})
WHERE top_player_share IS NOT NULL
QUALIFY rank <= 5
"""


def report_consistency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five lowest rolling standard deviations per week as Markdown lines."""
    return report.CONSISTENCY.top(build_feed_marts(spark, sf_dir).volatility())


CONSISTENCY_LINES_SQL = f"""
SELECT {WEEKLY_RANK_SQL.format("round(rolling_std_total_yards, 6)")},
    team, opponent, rolling_std_total_yards,
    printf('- **%s** vs %s: %.1f', team, opponent, rolling_std_total_yards) AS line
FROM ({MART_SQL})
WHERE rolling_std_total_yards IS NOT NULL
QUALIFY rank <= 5
"""


def insight_high_dependency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a bullet for each week whose highest top-player share is at least 45%."""
    return _build_rule_bullets(
        insights.HIGH_DEPENDENCY, build_feed_marts(spark, sf_dir).insights()
    )


HIGH_DEPENDENCY_BULLETS_SQL = f"""
SELECT season, week, 1 AS rule, team, opponent, top_player_share AS value,
    printf(
        '- **%s** had high dependency vs %s (%.0f%% of offense via %s).',
        team, opponent, top_player_share * 100, coalesce(top_player_name, 'None')
    ) AS line
FROM ({DEPENDENCY_LINES_SQL})
WHERE rank = 1 AND top_player_share >= 0.45
"""


def insight_pass_heavy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a bullet for each week whose highest pass share is at least 75%."""
    return _build_rule_bullets(
        insights.PASS_HEAVY, build_feed_marts(spark, sf_dir).yards()
    )


PASS_HEAVY_BULLETS_SQL = f"""
SELECT season, week, 2 AS rule, team, opponent, pass_share AS value,
    printf(
        '- **%s** was pass-heavy vs %s (pass share %.0f%%).', team, opponent, pass_share * 100
    ) AS line
FROM ({PASS_HEAVY_LINES_SQL})
WHERE rank = 1 AND pass_share >= 0.75
"""


def insight_run_heavy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a bullet for each week whose lowest pass share is at most 45%."""
    return _build_rule_bullets(
        insights.RUN_HEAVY, build_feed_marts(spark, sf_dir).yards()
    )


RUN_HEAVY_BULLETS_SQL = f"""
SELECT season, week, 3 AS rule, team, opponent, pass_share AS value,
    printf(
        '- **%s** leaned run-heavy vs %s (pass share %.0f%%).', team, opponent, pass_share * 100
    ) AS line
FROM ({RUN_HEAVY_LINES_SQL})
WHERE rank = 1 AND pass_share <= 0.45
"""


def insight_consistent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a bullet for each week whose lowest rolling standard deviation is at most 15 yards."""
    return _build_rule_bullets(
        insights.CONSISTENT, build_feed_marts(spark, sf_dir).volatility()
    )


CONSISTENT_BULLETS_SQL = f"""
SELECT season, week, 4 AS rule, team, opponent, rolling_std_total_yards AS value,
    printf(
        '- **%s** has been very consistent over the last 3 weeks (stddev %.1f yards).',
        team, rolling_std_total_yards
    ) AS line
FROM ({CONSISTENCY_LINES_SQL})
WHERE rank = 1 AND round(rolling_std_total_yards, 6) <= 15
"""


def _build_rule_bullets(rule: insights.Rule, team_games_df: DataFrame) -> DataFrame:
    return insights.build_insight_bullets(team_games_df, [rule]).drop("shown")


def insight_bullets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bullets for all four rules, flagging the first three per week as ``shown``."""
    return insights.build_insight_bullets(build_feed_marts(spark, sf_dir).team_weeks())


BULLETS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY season, week ORDER BY rule) <= 3 AS shown
FROM (
    {HIGH_DEPENDENCY_BULLETS_SQL} UNION ALL {PASS_HEAVY_BULLETS_SQL}
    UNION ALL {RUN_HEAVY_BULLETS_SQL} UNION ALL {CONSISTENT_BULLETS_SQL}
)
"""


def insight_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every team-game that meets a rule's threshold, not just each week's top-ranked one."""
    return insights.build_insight_alerts(build_feed_marts(spark, sf_dir).team_weeks())


ALERTS_SQL = f"""
WITH mart AS ({MART_SQL})
SELECT season, week, team, opponent, 'high_dependency' AS rule, top_player_share AS value
FROM mart WHERE top_player_share >= 0.45
UNION ALL SELECT season, week, team, opponent, 'pass_heavy', pass_share
FROM mart WHERE pass_share >= 0.75
UNION ALL SELECT season, week, team, opponent, 'run_heavy', pass_share
FROM mart WHERE pass_share <= 0.45
UNION ALL SELECT season, week, team, opponent, 'consistent', rolling_std_total_yards
FROM mart WHERE round(rolling_std_total_yards, 6) <= 15
"""


def weekly_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the marts, write reports for all 18 weeks of each season and read the reports back."""
    store, weeks = create_mart_store(spark, sf_dir)
    reports_dir = create_scratch_folder(spark)
    write_reports(store, weeks, reports_dir)
    return read_report_files(spark, reports_dir)


# Builds one report per row of `report_weeks`. Each line after the first is prefixed with a newline.
REPORTS_FOR_WEEKS_SQL = rf"""
WITH entries AS (
    SELECT season, week, 'offenses' AS part, rank, line FROM ({TOP_OFFENSE_LINES_SQL})
    UNION ALL SELECT season, week, 'bullets', rule, line FROM ({BULLETS_SQL}) WHERE shown
    UNION ALL SELECT season, week, 'passing', rank, line FROM ({PASS_HEAVY_LINES_SQL})
    UNION ALL SELECT season, week, 'running', rank, line FROM ({RUN_HEAVY_LINES_SQL})
    UNION ALL SELECT season, week, 'dependent', rank, line FROM ({DEPENDENCY_LINES_SQL})
    UNION ALL SELECT season, week, 'steady', rank, line FROM ({CONSISTENCY_LINES_SQL})
), parts AS (
    SELECT season, week, map(list(part), list(text)) AS texts
    FROM (
        SELECT season, week, part, string_agg(e'\n' || line, '' ORDER BY rank) AS text
        FROM entries GROUP BY season, week, part
    )
    GROUP BY season, week
)
SELECT season, week, printf('season_%d/week_%02d.md', season, week) AS path,
    concat(
        printf(e'# Weekly Insights Report\nSeason: **%d** | Week: **%02d**', season, week),
        e'\n\n## Top 5 Offenses (Total Yards)\n', texts['offenses'],
        e'\n\n## Insight Bullets\n' || texts['bullets'],
        e'\n\n## Offensive Tendencies (Pass Share)\n\n### Most Pass-Heavy', texts['passing'],
        e'\n\n### Most Run-Heavy', texts['running'],
        e'\n\n## Dependency Risk (Top Player Share)\n', texts['dependent'],
        e'\n\n## Consistency (Rolling 3-Week StdDev of Total Yards)\n',
        coalesce(
            texts['steady'],
            e'\n' || '_(Not enough prior weeks yet — available starting Week 03.)_'
        )
    ) AS markdown
FROM report_weeks LEFT JOIN parts USING (season, week)
"""
FEED_WEEKS_SQL = """
SELECT season, unnest(range(1, 19))::INT AS week FROM (SELECT DISTINCT season FROM player_stats)
"""
REPORTS_SQL = (
    f"WITH report_weeks AS ({FEED_WEEKS_SQL}) SELECT * FROM ({REPORTS_FOR_WEEKS_SQL})"
)
