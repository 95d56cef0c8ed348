"""Scheduled incremental load of the weeks that have received new rows since the last run.

The store tracks the raw row count for each week. Feeds are append-only, so a higher count detects
a new row even if it is a duplicate, has no timestamp or is backdated.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from yardmart.model import DEFAULT_THRESHOLDS, TIMESTAMP, WEEK_KEY, Thresholds
from yardmart.operators.normalize import conform_player_stats
from yardmart.plans.load import LoadPipeline
from yardmart.sources.files import AnyPath, Location
from yardmart.sources.store import Store
from yardmart.weeks import Weeks, collect_calendar

RowCounts = dict[tuple[int, int], int]


def load_changes(
    schedule: DataFrame,
    stats: DataFrame,
    store_path: AnyPath,
    report_folder: AnyPath,
    before: datetime | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> RowCounts:
    """Load every week that has new rows, and return the new row count per season and week.

    If ``before`` (a naive datetime) is given, only rows with an earlier or null ``published_at``
    are included. Progress is saved last, so the next run retries the weeks of a failed one.
    """
    store = Store(stats.sparkSession, store_path)
    if before is not None:
        published_at = col("published_at").try_cast(TIMESTAMP)
        cutoff = lit(before.isoformat()).cast(TIMESTAMP)
        stats = stats.filter(published_at.isNull() | (published_at < cutoff))
    progress_file = store.root / "_progress/rows_seen.json"
    previous_counts = _read_counts(progress_file)
    current_counts = collect_calendar(
        conform_player_stats(stats).dropna(subset=WEEK_KEY).groupBy(*WEEK_KEY).count()
    )
    updated_counts = {
        row[:2]: row[2]
        for row in current_counts
        if row[2] > previous_counts.get(row[:2], 0)
    }
    if updated_counts:
        LoadPipeline(
            schedule,
            stats,
            Weeks(frozenset(updated_counts)),
            store,
            report_folder,
            thresholds,
        ).run()
        progress_file.write_text(
            json.dumps(
                [
                    [*week, count]
                    for week, count in (previous_counts | updated_counts).items()
                ]
            )
        )
    return {
        week: count - previous_counts.get(week, 0)
        for week, count in updated_counts.items()
    }


def _read_counts(file: Location) -> RowCounts:
    return {(season, week): count for season, week, count in file.read_json() or []}
