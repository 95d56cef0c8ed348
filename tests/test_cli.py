"""End-to-end CLI tests, from feed files to console and file output."""

import random

import pytest

from tests import league, odd_feeds
from tests.support import assert_same_rows, make_df, collect_sorted_rows
from yardmart.cli import main
from yardmart.model import INSIGHTS, PLAYER_STATS, METRICS
from yardmart.plans.ingest import LATEST_PLAYER_STATS
from yardmart.plans.status import find_stale_weeks
from yardmart.sources.store import Store
from yardmart.streaming.jobs import DAILY_ARRIVALS_TABLE, BOX_SCORES


def yardmart(command, **options):
    arguments = [command] if isinstance(command, str) else command
    for name, value in options.items():
        arguments += [f"--{name}", str(value)]
    return main(arguments)


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    """Write the sample league as CSV feeds, load it via the CLI and return the base directory."""
    base_dir = tmp_path_factory.mktemp("site")
    league.schedule().write.csv(str(base_dir / "schedule"), header=True)
    league.stats().write.csv(str(base_dir / "stats"), header=True)
    paths = {
        name: base_dir / name for name in ("schedule", "stats", "store", "reports")
    }
    assert yardmart("load", season=2025, weeks="1-3", format="csv", **paths) == 0
    return base_dir


def test_load_and_report_write_identical_reports(site, tmp_path):
    assert (
        yardmart("report", store=site / "store", season=2025, week=3, reports=tmp_path)
        == 0
    )
    for reports_dir in (site / "reports", tmp_path):
        text = (reports_dir / "season_2025" / "week_03.md").read_text(encoding="utf-8")
        assert text == league.WEEK_3_REPORT


def test_pack_prints_selected_query(site, capsys):
    options = {"season": 2025, "week": 3, "only": "top_offenses_week"}
    assert yardmart("pack", store=site / "store", **options) == 0
    assert "|AAA |BBB     |310" in capsys.readouterr().out


def test_sql_runs_a_file_with_parameters(spark, site, tmp_path):
    sql_file = tmp_path / "question.sql"
    sql_file.write_text(
        "SELECT team, team_total_yards FROM mart_team_week WHERE week = :week;"
    )
    command = ["sql", str(sql_file), "--param", "week", "2"]
    assert yardmart(command, store=site / "store", output=tmp_path) == 0
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        ("AAA", 320),
        ("CCC", 0),
    ]


def test_sql_preserves_parameter_types_for_statements_and_directories(
    site, tmp_path, capsys
):
    sql = "SELECT team_total_yards FROM mart_team_week WHERE team = :team ORDER BY 1 LIMIT :k"
    (tmp_path / "broken.sql").write_text("SELECT nothing")
    (tmp_path / "fewest.sql").write_text(sql)
    for target, exit_code in ((sql, 0), (str(tmp_path), 1)):
        command = ["sql", target, "--param", "k", "1", "--param", "team", "AAA"]
        assert yardmart(command, store=site / "store") == exit_code
        captured = capsys.readouterr()
        assert "300" in captured.out and "310" not in captured.out
    assert "broken.sql" in captured.err


def test_status_lists_the_tables(site, capsys):
    assert yardmart("status", store=site / "store", reports=site / "reports") == 0
    stdout = capsys.readouterr().out
    assert "mart_team_week_volatility" in stdout and ".md" not in stdout


def test_user_errors_print_message_and_exit_with_code_1(site, tmp_path, capsys):
    assert yardmart("pack", store=tmp_path, season=2025, week=3) == 1
    assert "load it first" in capsys.readouterr().err
    assert yardmart("refresh", store=site / "store", season=2025, weeks="6-1") == 1
    assert "reversed" in capsys.readouterr().err


def test_refresh_propagates_ingested_rows_to_marts(store, tmp_path):
    fetched_files = [(1, 2020, "week,team,opponent,passing_yards\n2,AAA,BBB,40")]
    make_df(odd_feeds.FILES_SCHEMA, fetched_files).write.parquet(
        str(tmp_path / "files")
    )
    assert yardmart("ingest", files=tmp_path / "files", store=store.root) == 0
    assert store.has(PLAYER_STATS) and find_stale_weeks(store).count() == 3
    assert yardmart("refresh", store=store.root, season=2020, week=2) == 0
    assert collect_sorted_rows(store.read(INSIGHTS), "team", "pass_share") == [
        ("AAA", 1.0)
    ]


@pytest.fixture(scope="module")
def arrived(tmp_path_factory):
    """Write Parquet input feeds and return their directories, keyed by CLI option name."""
    base_dir = tmp_path_factory.mktemp("arrived")
    rng = random.Random(1)
    feeds = {
        "stats": make_df(
            odd_feeds.RELOAD_STATS_SCHEMA, odd_feeds.generate_reload_lines(rng)
        ),
        "schedule": make_df(
            odd_feeds.SCHEDULE_SCHEMA, odd_feeds.generate_schedule_rows(rng, 20)
        ),
        "requests": make_df(odd_feeds.REQUESTS_SCHEMA, odd_feeds.reload_requests()),
    }
    for name, df in feeds.items():
        df.write.parquet(str(base_dir / name))
    return {name: str(base_dir / name) for name in feeds}


def test_merge_and_stream_commands_read_input_directories(
    spark, arrived, store, tmp_path
):
    paths = {"stats": arrived["stats"], "store": store.root}
    box_score_options = {
        "schedule": arrived["schedule"],
        "state": tmp_path / "box_scores",
    }
    assert yardmart("merge", **paths) == 0
    assert yardmart(["stream", "arrivals"], state=tmp_path / "arrivals", **paths) == 0
    assert yardmart("stream-box-scores", **box_score_options, **paths) == 0
    assert (
        store.read(LATEST_PLAYER_STATS).count() > 0
        and store.read(BOX_SCORES).count() > 0
    )
    total_rows = sum(
        count
        for (count,) in collect_sorted_rows(
            store.read(DAILY_ARRIVALS_TABLE), "row_count"
        )
    )
    assert (
        total_rows
        == spark.read.parquet(arrived["stats"]).dropna(subset="published_at").count()
    )


def test_batch_and_streaming_reloads_match(spark, arrived, store, tmp_path):
    stream_store = Store(spark, tmp_path / "streamed")
    feeds = {name: arrived[name] for name in ("stats", "requests")}
    assert (
        yardmart("reload", store=store.root, reports=tmp_path / "reports", **arrived)
        == 0
    )
    assert (
        yardmart(
            "stream-reloads", store=stream_store.root, state=tmp_path / "state", **feeds
        )
        == 0
    )
    assert store.read(METRICS).count() > 0
    assert_same_rows(stream_store.read(METRICS), store.read(METRICS))


def test_builtin_queries_can_be_listed_and_run(tmp_path, capsys):
    league.stats().write.parquet(str(tmp_path / "player_stats.parquet"))
    assert yardmart("list") == 0
    assert "\nseason_average: " in capsys.readouterr().out
    assert yardmart(["query", "season_average"], feeds=tmp_path) == 0
    assert "310.0" in capsys.readouterr().out
