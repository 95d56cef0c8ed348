"""Tests for creating, overwriting, clearing and recreating stored tables."""

import shutil
from pathlib import Path

import pytest

from tests.support import make_df, collect_sorted_rows
from yardmart.model import INT, LONG, SEASON_KEY, TEXT, Table, build_schema
from yardmart.sources.store import (
    MissingTableError,
    SchemaDriftError,
    Store,
    StoreError,
)
from yardmart.weeks import Weeks

YARDS = Table("yards", build_schema(season=INT, week=INT, team=TEXT, yards=LONG))
SEASONS = Table("seasons", YARDS.schema, SEASON_KEY)
ROWS = [(2024, 1, "A", 1), (2025, 1, "A", 2), (2025, 2, "A", 3), (2025, 2, None, 4)]


def yards(*rows):
    return make_df(YARDS.schema, rows)


@pytest.fixture
def filled(store):
    store.replace_present(YARDS, yards(*ROWS))
    return store


def test_missing_table_error_includes_table_name(store):
    assert store.read_optional(YARDS) is None
    with pytest.raises(MissingTableError, match="yards"):
        store.read(YARDS)


def test_empty_first_write_creates_table(store):
    store.replace_weeks(YARDS, yards(), Weeks.of(2025, 1))
    assert store.read(YARDS).schema == YARDS.schema
    assert collect_sorted_rows(store.read(YARDS, Weeks.of(2025))) == []


def test_replace_weeks_overwrites_only_requested_weeks(filled):
    for _ in range(2):
        filled.replace_weeks(
            YARDS, yards((2025, 2, "B", 9), (2024, 1, "B", 9)), Weeks.of(2025, 2)
        )
        assert collect_sorted_rows(filled.read(YARDS)) == [*ROWS[:2], (2025, 2, "B", 9)]


def test_requested_week_without_rows_is_cleared_and_can_be_reloaded(filled):
    filled.replace_weeks(YARDS, yards((2025, 1, "B", 9)), Weeks.of(2025, "1-3"))
    assert collect_sorted_rows(filled.read(YARDS)) == [ROWS[0], (2025, 1, "B", 9)]
    filled.replace_weeks(YARDS, yards(ROWS[2]), Weeks.of(2025, 2))
    assert collect_sorted_rows(filled.read(YARDS, Weeks.of(2025, "2-5"))) == [ROWS[2]]


def test_season_partition_is_overwritten_in_full(store):
    store.replace_present(SEASONS, yards(*ROWS, (2023, 1, "A", 0)))
    store.replace_seasons(SEASONS, yards((2025, 7, "B", 9)), [2023, 2025])
    assert collect_sorted_rows(store.read(SEASONS)) == [ROWS[0], (2025, 7, "B", 9)]
    with pytest.raises(StoreError, match="not split"):
        store.replace_weeks(SEASONS, yards(), Weeks.of(2025, 7))


def test_write_resolves_columns_by_name_and_casts_to_stored_types(filled):
    reordered_df = make_df(
        "yards int, team string, week int, season int", [(9, "B", 3, 2025)]
    )
    filled.replace_present(YARDS, reordered_df)
    assert collect_sorted_rows(filled.read(YARDS, Weeks.of(2025, 3))) == [
        (2025, 3, "B", 9)
    ]


def test_schema_drift_raises_by_default_and_leaves_table_unchanged(filled):
    rows_before = collect_sorted_rows(filled.read(YARDS))
    with pytest.raises(SchemaDriftError, match="missing: .'yards'."):
        filled.replace_weeks(YARDS, yards(*ROWS).drop("yards"), Weeks.of(2025, 1))
    assert collect_sorted_rows(filled.read(YARDS)) == rows_before


def test_schema_drift_recreates_table_when_configured(spark, filled):
    store = Store(spark, filled.root, on_drift="recreate")
    drifted_df = yards(*ROWS[:3]).drop("yards")
    store.replace_weeks(YARDS, drifted_df, Weeks.of(2025, 1))
    store.replace_weeks(YARDS, drifted_df, Weeks.of(2025, 2))
    assert collect_sorted_rows(store.read(YARDS)) == [(2025, 1, "A"), (2025, 2, "A")]


def test_write_rejects_non_table_directory(spark, tmp_path):
    (tmp_path / "yards").mkdir()
    (tmp_path / "yards" / "notes.txt").write_text("keep me")
    with pytest.raises(StoreError, match="not a table"):
        Store(spark, tmp_path, on_drift="recreate").replace_present(YARDS, yards(*ROWS))
    assert [path.name for path in (tmp_path / "yards").iterdir()] == ["notes.txt"]


def test_failed_write_preserves_existing_rows(spark, filled):
    rows_before = collect_sorted_rows(filled.read(YARDS))
    failing_df = spark.range(2).selectExpr(
        "2025 AS season",
        "2 AS week",
        "'A' AS team",
        "if(id = 0, id, raise_error('no')) AS yards",
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        filled.replace_weeks(YARDS, failing_df, Weeks.of(2025, 2))
    assert collect_sorted_rows(filled.read(YARDS)) == rows_before


def test_append_ignores_uncommitted_files_from_killed_append(filled):
    table_dir = Path(str(filled.root)) / YARDS.name
    stale_dir = (
        table_dir
        / "_temporary"
        / "0"
        / "task_202501010000_0001_m_000000"
        / "season=2019"
    )
    shutil.copytree(table_dir / "season=2024", stale_dir)
    filled.append(YARDS, yards((2025, 2, "B", 9)))
    assert set(collect_sorted_rows(filled.read(YARDS))) == {*ROWS, (2025, 2, "B", 9)}
