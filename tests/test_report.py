"""Test insight rules, report rendering and report file I/O."""

import pytest

from tests import league
from tests.support import assert_same_rows, make_df, collect_sorted_rows
from yardmart.model import Thresholds
from yardmart.operators.feed_marts import FeedMarts
from yardmart.operators.insights import CONSISTENT, build_insight_bullets
from yardmart.operators.report import CONSISTENCY_PLACEHOLDER, weekly_reports
from yardmart.runtime import checkpoint
from yardmart.sources.report_files import read_report_files, write_report_files
from yardmart.weeks import Weeks


@pytest.fixture(scope="module")
def mart():
    return checkpoint(FeedMarts.of(league.stats()).team_weeks())


def render_report_markdown(week, *tables, **options):
    (report,) = weekly_reports(
        Weeks.of(league.SEASON, week), *tables, **options
    ).collect()
    return report.markdown


def test_full_report_matches_expected_markdown(mart):
    assert render_report_markdown(3, mart, mart, mart) == league.WEEK_3_REPORT


def test_empty_week_renders_headings_and_placeholder(mart):
    markdown = render_report_markdown(9, mart, mart, mart)
    assert "(Total Yards)\n\n\n## Offensive Tendencies" in markdown
    assert "### Most Pass-Heavy\n\n### Most Run-Heavy\n\n## Dependency" in markdown
    assert markdown.endswith(f"Total Yards)\n\n{CONSISTENCY_PLACEHOLDER}")
    assert "Bullets" not in markdown


def test_metrics_only_report_contains_only_top_offenses(mart):
    assert (
        render_report_markdown(3, mart)
        == league.WEEK_3_REPORT.partition("\n\n## Insight Bullets")[0]
    )


def test_consistency_bullet_is_shown_when_insights_are_missing(mart):
    markdown = render_report_markdown(3, mart, None, mart)
    assert (
        "- **AAA** has been very consistent over the last 3 weeks (stddev 10.0 yards)."
        in markdown
    )
    assert "Tendencies" not in markdown and "ependency" not in markdown


def test_bullets_respect_custom_thresholds(mart):
    markdown = render_report_markdown(
        3, mart, mart, mart, thresholds=Thresholds(pass_heavy=0.9)
    )
    assert "was pass-heavy" not in markdown and "very consistent" in markdown


def test_shows_at_most_three_bullets_per_week(mart):
    assert collect_sorted_rows(
        build_insight_bullets(mart), "week", "rule", "team", "shown"
    ) == [
        (1, 1, "AAA", True),
        (2, 1, "AAA", True),
        (2, 4, "AAA", True),
        (3, 1, "AAA", True),
        (3, 2, "AAA", True),
        (3, 3, "BBB", True),
        (3, 4, "AAA", False),
    ]


def test_stddev_floating_point_error_does_not_affect_threshold_or_tiebreak():
    volatility_df = make_df(
        "season int, week int, team string, opponent string, rolling_std_total_yards double",
        [
            (2025, 3, "AAA", "X", 15.000000000000002),
            (2025, 3, "BBB", "X", 14.999999999999998),
        ],
    )
    assert collect_sorted_rows(
        build_insight_bullets(volatility_df, [CONSISTENT]), "team"
    ) == [("AAA",)]


def test_report_files_round_trip_and_overwrite_longer_files(spark, mart, tmp_path):
    report_path = tmp_path / "season_2025" / "week_03.md"
    report_path.parent.mkdir()
    report_path.write_text("old " * 1000)
    reports_df = weekly_reports(Weeks.of(league.SEASON, "2-3"), mart, mart, mart)
    write_report_files(reports_df, tmp_path)
    assert report_path.read_bytes() == league.WEEK_3_REPORT.encode("utf-8")
    assert_same_rows(read_report_files(spark, tmp_path), reports_df)


def test_reading_missing_directory_returns_no_reports(spark, tmp_path):
    assert collect_sorted_rows(read_report_files(spark, tmp_path / "none")) == []
