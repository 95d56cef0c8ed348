"""Tests for ingesting fetched CSV files and upserting stat revisions."""

import random
import shutil
from datetime import datetime

import pytest

from tests.odd_feeds import FILES_SCHEMA, STATS_SCHEMA, generate_player_lines
from tests.support import assert_same_rows, make_df, collect_sorted_rows
from yardmart.model import PLAYER_STATS
from yardmart.operators.revisions import get_latest_stats, select_published_stats
from yardmart.plans.ingest import (
    LATEST_PLAYER_STATS,
    MALFORMED_RECORDS,
    REJECTED_FILES,
    ingest_files,
    upsert_latest_stats,
)
from yardmart.sources.stat_files import audit_files

# Synthetic files, including malformed ones.
HEADER = "season,recent_team,team,week,player_name,rushing_yards,rushing_yards"
MIXED_FILE = "\r\n".join(
    [
        "\ufeff" + HEADER,
        '1999,AAA,ZZZ,03,"Quill, ""Ada""",12.9,77',
        "",
        "1999,,ZZZ,4, Bo ,junk,77",
        HEADER,
        "1999,AAA,ZZZ,19,Cy,1,77",
        "1999,AAA,ZZZ,3,Cy",
    ]
)
FETCHED_FILES = [
    (1, 2020, MIXED_FILE),
    (2, 2020, None),
    (3, 2020, "team\nAAA"),
    (4, 2020, "week"),
]


def test_ingest_stores_valid_rows_and_quarantines_bad_input(store):
    ingest_files(store, make_df(FILES_SCHEMA, FETCHED_FILES))
    assert collect_sorted_rows(
        store.read(PLAYER_STATS),
        "season",
        "week",
        "team",
        "player_name",
        "rushing_yards",
    ) == [
        (2020, 3, "AAA", 'Quill, "Ada"', 12),
        (2020, 4, None, " Bo ", 0),
    ]
    assert collect_sorted_rows(store.read(REJECTED_FILES)) == [
        (2020, 2, "empty"),
        (2020, 3, "no_week"),
    ]
    assert collect_sorted_rows(store.read(MALFORMED_RECORDS)) == [
        (2020, 1, 5, 5, 7, "1999,AAA,ZZZ,3,Cy")
    ]
    assert store.read(REJECTED_FILES).schema == REJECTED_FILES.schema
    assert store.read(MALFORMED_RECORDS).schema == MALFORMED_RECORDS.schema


def test_reingest_overwrites_only_affected_weeks_and_quarantine_records(store):
    ingest_files(store, make_df(FILES_SCHEMA, FETCHED_FILES))
    ingest_files(
        store, make_df(FILES_SCHEMA, [(2, 2020, "week,team\n3,NEW"), (5, 2020, "")])
    )
    assert collect_sorted_rows(store.read(PLAYER_STATS), "week", "team") == [
        (3, "NEW"),
        (4, None),
    ]
    assert collect_sorted_rows(store.read(REJECTED_FILES), "file_id") == [(3,), (5,)]
    assert collect_sorted_rows(store.read(MALFORMED_RECORDS), "file_id") == [(1,)]


def test_audit_accounts_for_every_record():
    audit_df = audit_files(make_df(FILES_SCHEMA, FETCHED_FILES))
    assert collect_sorted_rows(audit_df.drop("missing_measures")) == [
        (1, "accepted", 5, 1, 2, 2),
        (2, "empty", 0, None, None, None),
        (3, "no_week", 1, None, None, None),
        (4, "accepted", 0, 0, 0, 0),
    ]
    assert audit_df.filter("file_id = 1").first().missing_measures == (
        "passing_tds,passing_yards,receiving_tds,receiving_yards,receptions,"
        "rushing_attempts,rushing_tds"
    )


def test_upsert_never_overwrites_newer_row_with_older(store):
    key = {"season": 2025, "week": 1, "team": "AAA", "player_id": "p1"}
    latest_ts = datetime(2025, 9, 9)
    for ts, yards in [
        (latest_ts, 5),
        (datetime(2025, 9, 8), 90),
        (None, 99),
        (latest_ts, 4),
    ]:
        row = {**key, "published_at": ts, "passing_yards": yards}
        upsert_latest_stats(store, make_df(STATS_SCHEMA, [row]))
    assert collect_sorted_rows(
        store.read(LATEST_PLAYER_STATS), "passing_yards", "published_at"
    ) == [(5, latest_ts)]
    assert store.read(LATEST_PLAYER_STATS).schema == LATEST_PLAYER_STATS.schema


def test_upsert_is_idempotent_and_order_independent(store):
    rows = generate_player_lines(random.Random(1), 300, seasons=[2025])
    for batch in (rows[200:], rows[:200], rows[200:]):
        upsert_latest_stats(store, make_df(STATS_SCHEMA, batch))
    assert_same_rows(
        store.read(LATEST_PLAYER_STATS),
        get_latest_stats(select_published_stats(make_df(STATS_SCHEMA, rows))),
    )


def test_upsert_recovers_from_interrupted_overwrite_without_data_loss(
    store, monkeypatch
):
    def delete_partition_and_fail(table, _df):
        shutil.rmtree(f"{store.root}/{table.name}/season=2025")
        raise ConnectionError("made up for the test")

    rows = generate_player_lines(random.Random(2), 200, seasons=[2025])
    upsert_latest_stats(store, make_df(STATS_SCHEMA, rows[:100]))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(store, "_overwrite", delete_partition_and_fail)
        upsert_latest_stats(store, make_df(STATS_SCHEMA, rows[100:]))
    upsert_latest_stats(store, make_df(STATS_SCHEMA, rows[100:]))
    assert_same_rows(
        store.read(LATEST_PLAYER_STATS),
        get_latest_stats(select_published_stats(make_df(STATS_SCHEMA, rows))),
    )
