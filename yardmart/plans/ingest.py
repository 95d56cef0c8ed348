"""Jobs that ingest fetched files, legacy feeds and revised stats into the player tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from yardmart.model import (
    INT,
    PLAYER_STATS,
    LONG,
    MEASURE_TYPES,
    SEASON_KEY,
    TEXT,
    TIMESTAMP,
    Table,
    build_schema,
)
from yardmart.operators.normalize import normalize_player_stats
from yardmart.operators.revisions import get_latest_stats, select_published_stats
from yardmart.runtime import run_concurrently
from yardmart.sources import stat_files
from yardmart.sources.store import Store
from yardmart.weeks import Weeks, collect_distinct_seasons

REJECTED_FILES = Table(
    "quarantine_stat_files",
    build_schema(season=INT, file_id=LONG, status=TEXT),
    SEASON_KEY,
)

MALFORMED_RECORDS = Table(
    "quarantine_stat_records",
    build_schema(
        season=INT,
        file_id=LONG,
        record_no=INT,
        field_count=INT,
        expected_field_count=INT,
        record=TEXT,
    ),
    SEASON_KEY,
)

LATEST_PLAYER_STATS = Table(
    "core_player_game_latest",
    build_schema(
        season=INT,
        week=INT,
        team=TEXT,
        player_id=TEXT,
        **MEASURE_TYPES,
        published_at=TIMESTAMP,
    ),
)


def load_player_stats(store: Store, stats: DataFrame) -> None:
    """Normalize a feed of any layout into the core table, overwriting the weeks it contains."""
    store.replace_present(PLAYER_STATS, normalize_player_stats(stats), gathered=True)


def ingest_files(store: Store, files: DataFrame) -> None:
    """Load stats from fetched CSV files, quarantining rejected files and malformed records.

    Entire weeks are overwritten, so pass all files for a week together.
    """
    seasons = collect_distinct_seasons(files)
    run_concurrently(
        store.spark,
        lambda: load_player_stats(store, stat_files.parse_player_stats(files)),
        lambda: _write_quarantine(
            store, REJECTED_FILES, stat_files.find_rejected_files(files), files, seasons
        ),
        lambda: _write_quarantine(
            store,
            MALFORMED_RECORDS,
            stat_files.find_malformed_records(files),
            files,
            seasons,
        ),
    )


def _write_quarantine(
    store: Store,
    table: Table,
    rejected: DataFrame,
    files: DataFrame,
    seasons: list[int],
) -> None:
    """Replace the quarantine rows for ``files``, preserving those of other files."""
    store.rewrite(
        table,
        Weeks.of(seasons),
        lambda stored: rejected.unionByName(
            stored.join(files.select("file_id"), "file_id", "anti")
        ),
    )


def upsert_latest_stats(store: Store, stats: DataFrame) -> None:
    """Upsert published stats into the latest-stats table. Older rows never overwrite newer ones.

    Only the weeks in the batch are read and rewritten. An interrupted upsert loses no data:
    rerunning the batch, or running any other, recovers the table.
    """
    incoming = select_published_stats(stats)
    weeks = Weeks.found_in(incoming)
    store.rewrite(
        LATEST_PLAYER_STATS,
        weeks,
        lambda stored: get_latest_stats(incoming.unionByName(stored)),
    )
