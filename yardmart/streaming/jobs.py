"""Streaming jobs that each maintain one table, matching the output of the batch operators.

Sources publish records up to months late, so there are no watermarks: no late data is dropped,
and results are independent of arrival order and micro-batch boundaries. Every function returns
the started query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from yardmart.analysis.games import box_scores, played_games
from yardmart.model import (
    DATE,
    DEFAULT_THRESHOLDS,
    DOUBLE,
    GAME_KEY,
    INSIGHTS,
    INT,
    PLAYER_STATS,
    LONG,
    METRICS,
    SEASON_KEY,
    TEAM_GAME_KEY,
    TEAM_GAME_KEY_TYPES,
    TEAM_SEASON_KEY,
    TEAM_WEEK_KEY,
    TEXT,
    TIMESTAMP,
    Table,
    Thresholds,
    build_schema,
)
from yardmart.operators import marts
from yardmart.operators.normalize import conform_player_stats
from yardmart.operators.reloads import Corrections
from yardmart.operators.repeats import deduplicate_stats, find_new_rows
from yardmart.quality.feeds import daily_arrivals
from yardmart.runtime import cached, checkpoint
from yardmart.sources.store import Store
from yardmart.streaming.sinks import PartitionedStateLog, StreamRunConfig
from yardmart.streaming.totals import RunningTotals
from yardmart.weeks import Weeks

TRENDS = Table(
    "mart_team_week_trend",
    build_schema(
        **TEAM_GAME_KEY_TYPES,
        team_total_yards=LONG,
        rolling_std_total_yards=DOUBLE,
        wow_change=LONG,
    ),
)

BOX_SCORES = Table(
    "mart_game_box_scores",
    build_schema(
        season=INT,
        week=INT,
        home_team=TEXT,
        away_team=TEXT,
        home_score=INT,
        away_score=INT,
        home_total_yards=LONG,
        away_total_yards=LONG,
        home_pass_share=DOUBLE,
        away_pass_share=DOUBLE,
    ),
)

DAILY_ARRIVALS_TABLE = Table(
    "monitor_daily_arrivals",
    build_schema(
        published_day=DATE,
        season=INT,
        week=INT,
        row_count=LONG,
        unassigned_rows=LONG,
        total_yards=LONG,
        last_published_at=TIMESTAMP,
    ),
    SEASON_KEY,
)


def stream_lines(
    stats: DataFrame, store: Store, run: StreamRunConfig
) -> StreamingQuery:
    """Append incoming stat lines that are not already in ``core_player_game_stats``.

    Each batch is deduplicated against the matching weeks of the target table, so the job is
    stateless, can take over from a backfill, and is idempotent when a batch is retried.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if store.has(PLAYER_STATS):
            new_df = find_new_rows(
                batch_df,
                store.read(PLAYER_STATS, Weeks.found_in(batch_df)),
                TEAM_WEEK_KEY,
            )
        else:
            new_df = deduplicate_stats(batch_df)
        store.append(PLAYER_STATS, new_df)

    return run.start(conform_player_stats(stats), "append", write_batch)


def stream_insights(
    stats: DataFrame,
    store: Store,
    run: StreamRunConfig,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Maintain ``mart_team_week_insights`` from each team-game's totals and top stat line."""
    totals = RunningTotals(
        store.spark, run, marts.YARD_SUMS, best_line=marts.player_sort_key()
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_weeks = totals.add(batch_df, batch_id)
        insights_df = marts.build_team_week_insights(
            totals.current(affected_weeks), thresholds
        )
        store.replace_weeks(INSIGHTS, insights_df, affected_weeks)

    return run.start(
        conform_player_stats(stats).filter("team IS NOT NULL"), "append", write_batch
    )


def stream_trends(
    stats: DataFrame, store: Store, run: StreamRunConfig
) -> StreamingQuery:
    """Maintain ``mart_team_week_trend``: total yards, rolling stddev and week-over-week change.

    A late record also affects subsequent games, so those weeks are rewritten too. Only teams
    present in the batch are recomputed; rows for other teams come from the state log.
    """
    totals = RunningTotals(store.spark, run, marts.YARD_SUMS)
    trend_log = PartitionedStateLog(store.spark, run, "trends")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_weeks = totals.add(batch_df, batch_id).and_later()
        totals_df = totals.current(
            affected_weeks.whole_seasons(), only=batch_df.select(*TEAM_SEASON_KEY)
        )
        updates_df = marts.with_trend(checkpoint(totals_df)).filter(
            affected_weeks.condition()
        )
        with cached(
            trend_log.overlay(
                updates_df.select(*TRENDS.columns),
                TEAM_GAME_KEY,
                affected_weeks,
                batch_id,
            )
        ) as merged_df:
            store.replace_weeks(TRENDS, merged_df.drop("changed"), affected_weeks)
            # Write the state log last: doing so invalidates the cached rows read from it.
            trend_log.record(merged_df.filter("changed").drop("changed"), batch_id)

    stream_df = totals.narrowed(
        conform_player_stats(stats).filter(marts.has_both_teams())
    )
    return run.start(stream_df, "append", write_batch)


def stream_reloads(
    reloaded_stats: DataFrame, requests: DataFrame, store: Store, run: StreamRunConfig
) -> StreamingQuery:
    """Overwrite weeks of ``core_team_week_metrics`` as data for their latest reload request arrives.

    Totals are tracked per request and ``requests`` is read at startup, so a restart can pick up
    newer requests. Every startup overwrites all requested weeks, clearing those with no data yet
    even if no file arrives. Each batch overwrites only the weeks it affects.
    """
    corrections = Corrections.from_requests(requests)
    totals = RunningTotals(
        store.spark, run, marts.METRIC_SUMS, ("request_id", *TEAM_GAME_KEY)
    )

    def overwrite_weeks(weeks: Weeks) -> None:
        if (totals_df := totals.current(weeks)) is None:
            store.clear_weeks(METRICS, weeks)
        else:
            store.replace_weeks(
                METRICS, corrections.select(totals_df).drop("request_id"), weeks
            )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        overwrite_weeks(totals.add(batch_df, batch_id) & corrections.weeks)

    overwrite_weeks(corrections.weeks)
    stream_df = conform_player_stats(reloaded_stats, carry=["request_id"]).filter(
        marts.has_both_teams()
    )
    return run.start(stream_df, "append", write_batch)


def stream_box_scores(
    schedule: DataFrame, stats: DataFrame, store: Store, run: StreamRunConfig
) -> StreamingQuery:
    """Maintain ``mart_game_box_scores`` from the schedule and stats streams, in any arrival order."""
    totals = RunningTotals(store.spark, run, marts.YARD_SUMS)
    score_log = PartitionedStateLog(store.spark, run, "scores", order=())
    yards_df = totals.narrowed(
        conform_player_stats(stats).filter(marts.has_both_teams())
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        games_df = played_games(batch_df)
        score_log.record(games_df, batch_id)
        affected_weeks = totals.add(
            batch_df.filter(marts.has_both_teams()).select(*yards_df.columns), batch_id
        )
        affected_weeks |= Weeks.found_in(games_df)
        box_scores_df = box_scores(
            score_log.read(affected_weeks), totals.current(affected_weeks)
        )
        store.replace_weeks(BOX_SCORES, box_scores_df, affected_weeks)

    scores_df = schedule.select(*GAME_KEY, "home_score", "away_score")
    return run.start(
        yards_df.unionByName(scores_df, allowMissingColumns=True), "append", write_batch
    )


def stream_arrivals(
    stats: DataFrame, store: Store, run: StreamRunConfig
) -> StreamingQuery:
    """Maintain ``monitor_daily_arrivals``: row counts by publication day and game week.

    Table size is bounded by the calendar, not by input volume, so each batch rewrites it in full.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.replace_present(DAILY_ARRIVALS_TABLE, batch_df)

    return run.start(daily_arrivals(stats), "complete", write_batch)
