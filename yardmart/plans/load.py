"""The main job: load weeks of schedule and statistics into the store and write their reports.

Any number of weeks and seasons is processed in one set-based run with one write per table. Every
stage overwrites its output, so a load can be rerun, resumed or split by week in any order.
"""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

from yardmart.model import DEFAULT_THRESHOLDS, GAMES, PLAYER_STATS, Thresholds
from yardmart.operators.normalize import normalize_games, normalize_player_stats
from yardmart.operators.reloads import Corrections
from yardmart.plans.refresh import (
    refresh_marts,
    refresh_metrics,
    read_team_game_totals,
    write_reports,
)
from yardmart.runtime import run_concurrently
from yardmart.sources.files import AnyPath, Location
from yardmart.sources.store import DriftPolicy, Store
from yardmart.weeks import Seasons, WeekNumbers, Weeks

log = logging.getLogger(__name__)

STAGES = ("core", "metrics", "marts", "reports")


@dataclass(frozen=True)
class LoadPipeline:
    """Loads the given weeks from two raw feeds, inferring their layouts from column names."""

    schedule: DataFrame
    stats: DataFrame
    weeks: Weeks
    store: Store
    report_folder: AnyPath
    thresholds: Thresholds = DEFAULT_THRESHOLDS

    def run(self, run_id: str | None = None, until: str = STAGES[-1]) -> list[str]:
        """Run the stages up to and including ``until``, and return the names of those that ran.

        With a ``run_id``, each stage writes a completion marker to the store and is skipped by
        later runs with that ID, so a restarted backfill need not scan and shuffle the raw feed.
        """
        if until not in STAGES:
            raise ValueError(
                f"Unknown stage {until!r}; the stages are {', '.join(STAGES)}."
            )
        store, weeks = self.store, self.weeks
        get_totals = cache(lambda: read_team_game_totals(store, weeks))
        actions: dict[str, Callable[[], None]] = {
            "core": self._write_core,
            "metrics": lambda: refresh_metrics(store, get_totals(), weeks),
            "marts": lambda: refresh_marts(store, get_totals(), weeks, self.thresholds),
            "reports": lambda: write_reports(
                store, weeks, self.report_folder, self.thresholds
            ),
        }
        pending_stages = [
            stage
            for stage in STAGES[: STAGES.index(until) + 1]
            if run_id is None or not self._finished(run_id, stage)
        ]
        for stage in pending_stages:
            start_time = time.monotonic()
            actions[stage]()
            if run_id is not None:
                self._marker(run_id, stage).write_text(self._description())
            log.info("Stage %s took %.1f s.", stage, time.monotonic() - start_time)
        return pending_stages

    def _write_core(self) -> None:
        # Build both plans first so that a missing feed column fails before any write.
        games = normalize_games(self.schedule, self.weeks)
        player_stats = normalize_player_stats(self.stats, self.weeks)
        run_concurrently(
            self.store.spark,
            lambda: self.store.replace_weeks(
                PLAYER_STATS, player_stats, self.weeks, gathered=True
            ),
            lambda: self.store.replace_weeks(GAMES, games, self.weeks),
        )

    def _finished(self, run_id: str, stage: str) -> bool:
        marker = self._marker(run_id, stage)
        saved_description = marker.read_text() if marker.exists() else ""
        if saved_description and saved_description != self._description():
            raise ValueError(
                f"The run id {run_id!r} was already used for other weeks, reports or thresholds."
            )
        return bool(saved_description)

    def _marker(self, run_id: str, stage: str) -> Location:
        if not re.fullmatch(r"\w[\w.-]*", run_id):
            raise ValueError(
                f"A run id is made of letters, digits, '.', '_' and '-': {run_id!r}."
            )
        return self.store.root / f"_runs/{run_id}/{stage}"

    def _description(self) -> str:
        report_uri = Location(self.store.spark, self.report_folder).uri
        return f"{self.weeks.by_season()}\n{report_uri}\n{self.thresholds}\n"


def load_weeks(
    schedule: DataFrame,
    stats: DataFrame,
    season: Seasons,
    weeks: WeekNumbers,
    store_path: AnyPath,
    report_folder: AnyPath,
    *,
    run_id: str | None = None,
    until: str = STAGES[-1],
    on_drift: DriftPolicy = "fail",
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> Store:
    """Load one week (``3``) or a range (``"1-6"``) of one or more seasons, and return the store.

    Weeks outside 1 to 18, a reversed range and statistics without a ``week`` column raise
    ``ValueError`` before any write. See :meth:`LoadPipeline.run` for ``run_id`` and ``until``.
    """
    store = Store(stats.sparkSession, store_path, on_drift)
    pipeline = LoadPipeline(
        schedule, stats, Weeks.of(season, weeks), store, report_folder, thresholds
    )
    pipeline.run(run_id, until)
    return store


def reload_weeks(
    schedule: DataFrame,
    requests: DataFrame,
    reloaded: DataFrame,
    store: Store,
    report_folder: AnyPath,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> Weeks:
    """Overwrite the weeks of all valid requests with the reloaded rows, and return those weeks.

    A week with no reloaded rows is cleared. Invalid requests do not modify the store.
    """
    corrections = Corrections.from_requests(requests)
    if corrections.weeks:
        stats = corrections.select(reloaded)
        LoadPipeline(
            schedule, stats, corrections.weeks, store, report_folder, thresholds
        ).run()
    return corrections.weeks
