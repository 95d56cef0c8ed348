"""Repeated, incremental, resumed and corrective loads of the sample league."""

import shutil
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from tests import league
from tests.odd_feeds import REQUESTS_SCHEMA
from tests.support import assert_same_rows, make_df, collect_sorted_rows
from yardmart.model import (
    GAMES,
    INSIGHTS,
    PLAYER_STATS,
    LOADED_TABLES,
    METRICS,
    VOLATILITY,
    Thresholds,
)
from yardmart.plans import refresh
from yardmart.plans.changes import load_changes
from yardmart.plans.load import LoadPipeline, load_weeks, reload_weeks
from yardmart.plans.pack import (
    PACK,
    PackError,
    PackQuery,
    get_pack_queries,
    publish_view,
    run_pack,
)
from yardmart.plans.sql_files import raise_failures, run_sql_files
from yardmart.plans.status import check_reports, build_inventory, find_stale_weeks
from yardmart.sources.store import MissingTableError, Store
from yardmart.weeks import Weeks


def load(base_dir, weeks="1-3", stats=None, **options):
    stats = league.stats() if stats is None else stats
    output_dirs = (base_dir / "store", base_dir / "reports")
    return load_weeks(
        league.schedule(), stats, league.SEASON, weeks, *output_dirs, **options
    )


def modification_times(base_dir):
    return {
        path: path.stat().st_mtime_ns for path in base_dir.rglob("*") if path.is_file()
    }


def assert_same_tables(actual, expected):
    for table in LOADED_TABLES:
        assert_same_rows(actual.read(table), expected.read(table))


@pytest.fixture(scope="module")
def loaded_folder(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("loaded")
    load(base_dir)
    return base_dir


@pytest.fixture
def loaded(spark, loaded_folder):
    """Return the shared store from an uninterrupted load. Tests must not modify it."""
    return Store(spark, loaded_folder / "store")


@pytest.fixture
def copy(spark, loaded_folder, tmp_path):
    """Copy the shared store and its reports to the test's temporary directory."""
    shutil.copytree(loaded_folder, tmp_path, dirs_exist_ok=True)
    return Store(spark, tmp_path / "store")


def test_load_writes_all_tables_and_reports(loaded, loaded_folder):
    assert all(loaded.read(table).schema == table.schema for table in LOADED_TABLES)
    first_week_df = build_inventory(loaded).filter("week = 1")
    assert collect_sorted_rows(
        first_week_df, "table_name", "row_count", "total_yards"
    ) == [
        (GAMES.name, 1, None),
        (PLAYER_STATS.name, 5, 730),
        (METRICS.name, 2, 700),
        (INSIGHTS.name, 2, 700),
        (VOLATILITY.name, 2, None),
    ]
    report_dir = loaded_folder / "reports" / "season_2025"
    assert {path.name for path in report_dir.iterdir()} == {
        "week_01.md",
        "week_02.md",
        "week_03.md",
    }
    assert (report_dir / "week_03.md").read_text(
        encoding="utf-8"
    ) == league.WEEK_3_REPORT
    assert collect_sorted_rows(find_stale_weeks(loaded)) == []


def test_load_is_idempotent_and_order_independent(loaded, tmp_path):
    for weeks in (3, 1, "1-2"):
        store = load(tmp_path, weeks)
    assert_same_tables(store, loaded)


def test_weekly_load_overwrites_only_target_week_and_volatility(copy, tmp_path):
    mtimes_before = modification_times(tmp_path)
    load(tmp_path, 3)
    mtimes_after = modification_times(tmp_path)
    modified = [
        str(path)
        for path in mtimes_before
        if mtimes_after.get(path) != mtimes_before[path]
    ]
    assert any(path.endswith("week_03.md") for path in modified)
    assert all(
        any(part in path for part in ("week=3", "week_03.md", VOLATILITY.name))
        for path in modified
    )


@pytest.mark.parametrize("weeks", [0, 19, "3-1"])
def test_rejects_invalid_weeks_before_writing(tmp_path, weeks):
    with pytest.raises(ValueError):
        load(tmp_path, weeks)
    assert list(tmp_path.iterdir()) == []


def test_rejects_stats_without_week_column_before_writing(tmp_path):
    with pytest.raises(ValueError, match="week column"):
        load(tmp_path, stats=league.stats().drop("week"))
    assert list(tmp_path.iterdir()) == []


def test_load_resumes_from_failed_stage(loaded, store, tmp_path, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError("made up for the test")

    weeks = Weeks.of(league.SEASON, "1-3")
    backfill = LoadPipeline(
        league.schedule(), league.stats(), weeks, store, tmp_path / "reports"
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(refresh, "rebuild_volatility", raise_connection_error)
        backfill.run("first")
    assert store.has(INSIGHTS) and not store.has(VOLATILITY)
    assert set(collect_sorted_rows(find_stale_weeks(store), "table_name")) == {
        (VOLATILITY.name,)
    }

    assert backfill.run("first") == ["marts", "reports"]
    assert backfill.run("first") == []
    assert_same_tables(store, loaded)
    with pytest.raises(ValueError, match="other weeks"):
        load(tmp_path, 1, run_id="first")
    for overrides in (
        {"report_folder": tmp_path / "elsewhere"},
        {"thresholds": Thresholds(0.5)},
    ):
        with pytest.raises(ValueError, match="already used"):
            replace(backfill, **overrides).run("first")


def test_reload_clears_empty_week_and_leaves_later_reports_stale(copy, tmp_path):
    requests_df = make_df(
        REQUESTS_SCHEMA, [(7, datetime(2026, 1, 1), league.SEASON, 1, 2)]
    )
    corrected_row = (7, league.SEASON, 1, "AAA", "BBB", "a1", "Ada", "100", "0", "0")
    out_of_range_row = (7, league.SEASON, 3, "AAA", "BBB", "a1", "Ada", "999", "0", "0")
    reload_df = make_df(
        f"request_id bigint, {league.STATS_SCHEMA}", [corrected_row, out_of_range_row]
    )
    reload_weeks(league.schedule(), requests_df, reload_df, copy, tmp_path / "reports")

    assert collect_sorted_rows(
        publish_view(copy), "week", "team", "team_total_yards"
    ) == [
        (1, "AAA", 100),
        (3, "AAA", 310),
        (3, "BBB", 200),
    ]
    assert collect_sorted_rows(
        build_inventory(copy).filter("week = 2"), "table_name"
    ) == [(GAMES.name,)]
    report_status_df = check_reports(copy, tmp_path / "reports")
    assert collect_sorted_rows(report_status_df, "week", "stale") == [
        (1, False),
        (2, False),
        (3, True),
    ]


def test_invalid_reload_requests_modify_no_files(copy, tmp_path):
    invalid_ranges = [(3, 1), (0, 2), (3, 19), (None, 3)]
    requests_df = make_df(
        REQUESTS_SCHEMA,
        [(1, datetime(2026, 1, 1), 2025, *weeks) for weeks in invalid_ranges],
    )
    reload_df = make_df(f"request_id bigint, {league.STATS_SCHEMA}", [])
    mtimes_before = modification_times(tmp_path)
    assert not reload_weeks(
        league.schedule(), requests_df, reload_df, copy, tmp_path / "reports"
    )
    assert modification_times(tmp_path) == mtimes_before


def test_view_keeps_metrics_when_downstream_marts_are_missing(spark, tmp_path):
    publish_view(load(tmp_path, 1, until="metrics"))
    view_df = spark.sql(
        "SELECT team, pass_share, rolling_std_total_yards FROM mart_team_week"
    )
    assert collect_sorted_rows(view_df) == [("AAA", None, None), ("BBB", None, None)]


def test_pack_continues_after_query_failure_and_reports_it(spark, loaded):
    def broken_ranking(mart_df):
        return mart_df.selectExpr("raise_error(team) AS value")

    queries = [
        PackQuery(broken_ranking, "value"),
        *get_pack_queries("top_offenses_week"),
    ]
    run = run_pack(spark, loaded.root, league.SEASON, 3, queries)
    assert collect_sorted_rows(run.gathered()) == [
        ("top_offenses_week", 1, "AAA", 310.0),
        ("top_offenses_week", 2, "BBB", 200.0),
    ]
    with pytest.raises(PackError, match="broken_ranking"):
        run.raise_failures()


def test_pack_succeeds_on_empty_week(spark, loaded):
    run = run_pack(spark, loaded.root, 1999, 3)
    assert (len(run.results), run.failures, run.gathered().count()) == (
        len(PACK),
        {},
        0,
    )


def test_pack_rejects_missing_store_and_unknown_query_names(spark, tmp_path):
    with pytest.raises(MissingTableError, match="load it first"):
        run_pack(spark, tmp_path / "nowhere", league.SEASON, 3)
    with pytest.raises(ValueError, match="no query"):
        get_pack_queries("best_kickers")


def test_published_view_reflects_later_loads_in_current_and_new_sessions(
    spark, copy, tmp_path
):
    query = "SELECT week, max(top_player_yards) FROM mart_team_week GROUP BY week"
    publish_view(copy)
    week_4_df = league.stats().filter("week = 1").withColumn("week", lit(4))
    load(tmp_path, "3-4", week_4_df)
    expected = [(1, 250), (2, 160), (4, 250)]
    assert collect_sorted_rows(spark.sql(query)) == expected
    other_session = spark.newSession()
    Store.open(other_session, tmp_path / "store")
    assert collect_sorted_rows(other_session.sql(query)) == expected


def test_sql_files_run_in_order_and_report_failure_reasons(spark, loaded, tmp_path):
    files = {
        "a.sql": b"SELECT raise_error(team) FROM mart_team_week WHERE team = 'CCC'",
        "b.sql": b"\n",
        "c.sql": b"\xff",
        "d.sql": "\ufeff-- ß\nSELECT team FROM mart_team_week ORDER BY 1 DESC LIMIT :k;".encode(),
        "e.txt": b"no SQL",
    }
    with pytest.raises(ValueError, match="no .sql file"):
        run_sql_files(spark, loaded.root, tmp_path)
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    with pytest.raises(MissingTableError):
        run_sql_files(spark, tmp_path / "nowhere", tmp_path)
    results = run_sql_files(spark, loaded.root, tmp_path, {"k": 1, "unused": "x"})
    assert [result.status for result in results] == [
        "failed",
        "empty",
        "failed",
        "passed",
    ]
    assert collect_sorted_rows(results[-1].rows) == [("CCC",)]
    with pytest.raises(
        PackError, match="(?s)3 of 4.*a.sql: .*CCC.*b.sql: .*no statement.*utf-8"
    ):
        raise_failures(results)


def test_incremental_load_processes_only_changed_weeks_and_recovers_from_failure(
    loaded, store, tmp_path, monkeypatch
):
    def run_incremental_load(stats):
        return load_changes(league.schedule(), stats, store.root, tmp_path / "reports")

    assert run_incremental_load(league.stats().filter("week < 3")) == {
        (2025, 1): 6,
        (2025, 2): 3,
    }
    updated_df = make_df(
        league.STATS_SCHEMA, [*league.STATS_ROWS, league.STATS_ROWS[0]]
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(refresh, "rebuild_volatility", None)
        run_incremental_load(updated_df)
    assert run_incremental_load(updated_df) == {(2025, 1): 1, (2025, 3): 5}
    assert run_incremental_load(updated_df) == {}
    assert_same_tables(store, loaded)
