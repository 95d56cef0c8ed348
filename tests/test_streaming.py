"""Test streaming jobs against batch operators with out-of-order data, crashes and restarts."""

import random
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from tests import odd_feeds
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
)
from yardmart.analysis.games import box_scores
from yardmart.model import INSIGHTS, PLAYER_STATS, METRICS, WEEK_KEY
from yardmart.operators import repeats, team_weeks
from yardmart.operators.feed_marts import FeedMarts
from yardmart.operators.normalize import normalize_player_stats
from yardmart.quality.feeds import daily_arrivals
from yardmart.sources.store import Store
from yardmart.streaming import feeds, jobs
from yardmart.streaming.replay import ReplaySource, replay_batches
from yardmart.streaming.sinks import PartitionedStateLog, StreamRunConfig
from yardmart.weeks import Weeks


class CrashingStore(Store):
    """A store that can inject a failure after a write, before the micro-batch is committed."""

    crash = False

    def _finish(self):
        if self.crash:
            self.crash = False
            raise ConnectionError("crash made up for the test")

    def append(self, *args):
        super().append(*args)
        self._finish()

    def replace_weeks(self, *args):
        super().replace_weeks(*args)
        self._finish()

    def replace_present(self, *args):
        super().replace_present(*args)
        self._finish()


class LandingZone:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.rows = []
        self.stream = feeds.watch_folder(spark, folder, schema, files_per_batch=1)

    def drop(self, rows):
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self.schema, rows), self.folder / filename)
        self.rows += rows


@pytest.fixture
def store(spark, tmp_path):
    return CrashingStore(spark, tmp_path / "store")


@pytest.fixture
def run(tmp_path):
    return StreamRunConfig(tmp_path / "state")


@pytest.fixture
def stats(spark, tmp_path):
    return LandingZone(spark, tmp_path / "stats", feeds.STATS_SCHEMA)


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(5)
    rows = odd_feeds.generate_player_lines(rng, 200, seasons=[2025])
    rng.shuffle(rows)
    return rows


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return accumulators of total rows scanned, keyed by table or state log name."""
    counts = defaultdict(lambda: spark.sparkContext.accumulator(0))
    original_read = Store.read

    def counting_read(store, table, weeks=None):
        accumulator = counts[table.name]

        def count_row():
            accumulator.add(1)
            return True

        return original_read(store, table, weeks).filter(
            udf(count_row, "boolean").asNondeterministic()()
        )

    monkeypatch.setattr(Store, "read", counting_read)
    return counts


def batch_insights(feed):
    return FeedMarts.of(feed).insights()


def batch_trends(feed):
    return FeedMarts.of(feed).volatility()


@pytest.mark.parametrize(
    "job, table, batch_job",
    [
        (jobs.stream_lines, PLAYER_STATS, normalize_player_stats),
        (jobs.stream_insights, INSIGHTS, batch_insights),
        (jobs.stream_trends, jobs.TRENDS, batch_trends),
        (jobs.stream_arrivals, jobs.DAILY_ARRIVALS_TABLE, daily_arrivals),
    ],
    ids=["lines", "insights", "trends", "arrivals"],
)
def test_mid_batch_crash_causes_no_data_loss_or_duplicates(
    stats, store, run, lines, job, table, batch_job
):
    stats.drop(lines[:100])
    stats.drop(lines[100:200])
    job(stats.stream, store, run).awaitTermination()
    stats.drop(lines[180:])
    store.crash = True
    with pytest.raises(StreamingQueryException, match="made up"):
        job(stats.stream, store, run).awaitTermination()
    job(stats.stream, store, run).awaitTermination()

    assert store.read(table).schema == table.schema
    expected = batch_job(make_df(odd_feeds.STATS_SCHEMA, stats.rows)).select(
        *table.columns
    )
    assert_same_rows(store.read(table), expected)


def test_stream_lines_continues_from_backfill(stats, store, run, lines):
    store.replace_present(
        PLAYER_STATS,
        normalize_player_stats(make_df(odd_feeds.STATS_SCHEMA, lines[:150])),
    )
    stats.drop(lines[100:])
    jobs.stream_lines(stats.stream, store, run).awaitTermination()
    assert_same_rows(
        store.read(PLAYER_STATS),
        normalize_player_stats(make_df(odd_feeds.STATS_SCHEMA, lines)),
    )


@pytest.mark.parametrize("limit", [0, 100])
def test_find_new_rows_matches_with_and_without_broadcast(monkeypatch, limit):
    monkeypatch.setattr(repeats, "MAX_BROADCAST_KEYS", limit)
    incoming_df = make_df(
        "team string, yards int", [("A", 1), ("A", 2), ("A", 2), (None, 1), (None, 2)]
    )
    stored_df = make_df("team string, yards int", [("A", 1), (None, 1), ("B", 2)])
    assert collect_sorted_rows(
        repeats.find_new_rows(incoming_df, stored_df, ["team"])
    ) == [(None, 2), ("A", 2)]


def test_box_scores_handle_stats_arriving_before_or_after_schedule(
    spark, tmp_path, stats, store, run, lines
):
    games = [
        row
        for row in odd_feeds.generate_schedule_rows(random.Random(2), 300)
        if row["week"] == 3
    ]
    schedule = LandingZone(spark, tmp_path / "schedule", feeds.SCHEDULE_SCHEMA)
    for stats_batch, schedule_batch in [
        (lines[:150], []),
        ([], games[:40]),
        (lines[150:], games[40:]),
    ]:
        stats.drop(stats_batch)
        schedule.drop(schedule_batch)
        jobs.stream_box_scores(
            schedule.stream, stats.stream, store, run
        ).awaitTermination()

    yards = FeedMarts.of(make_df(odd_feeds.STATS_SCHEMA, lines)).yards()
    assert store.read(jobs.BOX_SCORES).schema == jobs.BOX_SCORES.schema
    assert_same_rows(
        store.read(jobs.BOX_SCORES),
        box_scores(make_df(odd_feeds.SCHEDULE_SCHEMA, games), yards),
    )


def line(week, player, yards, request_id=None, team="AAA"):
    team_game = {"season": 2025, "week": week, "team": team, "opponent_team": "BBB"}
    return {
        **team_game,
        "player_id": player,
        "passing_yards": yards,
        "request_id": request_id,
    }


@pytest.mark.parametrize("crowd", [2, 50_000])
def test_micro_batch_scans_stored_stats_once(
    stats, store, run, rows_read, monkeypatch, crowd
):
    monkeypatch.setattr(team_weeks, "_CROWD", crowd)
    stats.drop([line(1, "p1", 10), line(1, "p2", 20), line(1, "p3", 30, team="CCC")])
    jobs.stream_lines(stats.stream, store, run).awaitTermination()
    stats.drop([line(1, "p1", 10), line(1, "p4", 40, team="CCC")])
    jobs.stream_lines(stats.stream, store, run).awaitTermination()

    assert rows_read[PLAYER_STATS.name].value == 3
    assert collect_sorted_rows(store.read(PLAYER_STATS), "player_id") == [
        ("p1",),
        ("p2",),
        ("p3",),
        ("p4",),
    ]


def test_stream_lines_handles_nulls_duplicates_and_empty_batches(stats, store, run):
    missing_id_rows = [line(1, None, None, team=None), line(1, "", 0, team=None)]
    for batch in (
        [],
        missing_id_rows * 2,
        [*missing_id_rows, line(1, None, 0, team=None)],
        [line(None, "p1", 5), line(19, "p1", 5)],
        [line(2, "p1", 5, team=""), line(2, "p1", 6, team="")],
    ):
        stats.drop(batch)
        jobs.stream_lines(stats.stream, store, run).awaitTermination()
    assert collect_sorted_rows(
        store.read(PLAYER_STATS), "week", "team", "player_id", "passing_yards"
    ) == [
        (1, None, None, 0),
        (1, None, "", 0),
        (2, "", "p1", 5),
        (2, "", "p1", 6),
    ]


def test_box_scores_aggregate_edge_case_rows_without_rereading_them(
    spark, tmp_path, stats, store, run, rows_read
):
    schedule = LandingZone(spark, tmp_path / "schedule", feeds.SCHEDULE_SCHEMA)
    schedule.drop(
        [(2025, 1, home, "BBB", 7, 3) for home in ("AAA", "AAA", "CCC", None)]
    )
    stats.drop([line(1, None, 10), line(1, None, 10), line(1, "p1", None, team="CCC")])
    jobs.stream_box_scores(schedule.stream, stats.stream, store, run).awaitTermination()
    stats.drop([line(1, None, 10), line(1, "", 10), line(1, "p1", 99, team=None)])
    jobs.stream_box_scores(schedule.stream, stats.stream, store, run).awaitTermination()

    assert rows_read["seen"].value == 1
    assert collect_sorted_rows(store.read(jobs.BOX_SCORES).drop(*WEEK_KEY)) == [
        ("AAA", "BBB", 7, 3, 20, None, 1.0, None),
        ("CCC", "BBB", 7, 3, 0, None, None, None),
    ]


def test_prehashed_rows_match_state_log_fingerprints():
    df = make_df(
        "team string, id string, yards int",
        [("A", None, 1), ("A", "", 1), ("B", "p", 0)],
    )
    prehashed_df = repeats.hash_detail_columns(df, ["team"], ["yards"])
    hash_exprs = [f"xxhash64({salt}, id, id IS NULL) AS hash_{salt}" for salt in (1, 2)]
    expected = df.filter("yards != 0").selectExpr("team", "yards", *hash_exprs)
    assert collect_sorted_rows(prehashed_df.filter("yards = 0")) == [
        ("B", 0, None, None)
    ]
    assert_same_rows(
        repeats.fingerprint_rows(prehashed_df, ["team"], ["yards"]), expected
    )


def test_late_burst_of_duplicates_recomputes_only_affected_team(
    spark, stats, store, run
):
    stats.drop(
        [
            line(week, "p1", 10, team=team)
            for week in (1, 2, 3)
            for team in ("AAA", "CCC")
        ]
    )
    jobs.stream_trends(stats.stream, store, run).awaitTermination()
    stats.drop([line(2, "p2", 5)] * 10_000)
    query = jobs.stream_trends(stats.stream, store, run)
    query.awaitTermination()

    def read_logged_keys(log_name):
        entries = PartitionedStateLog(spark, run, log_name).read(Weeks.of(2025))
        return collect_sorted_rows(entries.filter("batch = 1"), "team", "week")

    assert read_logged_keys("seen") == [("AAA", 2)] and read_logged_keys("trends") == [
        ("AAA", 2),
        ("AAA", 3),
    ]
    assert query.lastProgress.stateOperators == []
    assert collect_sorted_rows(
        store.read(jobs.TRENDS).filter("week > 1"), "team", "week", "wow_change"
    ) == [
        ("AAA", 2, 5),
        ("AAA", 3, -5),
        ("CCC", 2, 0),
        ("CCC", 3, 0),
    ]


def test_trends_log_only_changed_rows_without_rereading_them(
    spark, stats, store, run, rows_read
):
    stats.drop([line(1, None, None), *[line(week, None, 10) for week in (3, 4, 5)] * 2])
    jobs.stream_trends(stats.stream, store, run).awaitTermination()
    stats.drop(
        [
            line(1, None, 0),
            line(2, "", 4),
            line(5, None, 10),
            line(5, "p1", 9, team=None),
        ]
    )
    jobs.stream_trends(stats.stream, store, run).awaitTermination()

    assert rows_read["trends"].value == 4
    entries = PartitionedStateLog(spark, run, "trends").read(Weeks.of(2025))
    assert collect_sorted_rows(entries.filter("batch = 1"), "week") == [
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted_rows(
        store.read(jobs.TRENDS), "week", "team_total_yards", "wow_change"
    ) == [
        (1, 0, None),
        (2, 4, 4),
        (3, 10, 6),
        (4, 10, 0),
        (5, 10, 0),
    ]


def test_retried_batch_detects_same_changes(spark, run):
    state_log = PartitionedStateLog(spark, run, "totals")
    schema = "season int, week int, team string, yards int"
    state_log.record(make_df(schema, [(2025, 1, team, None) for team in "ABC"]), 0)
    batch_df = make_df(
        schema, [(2025, 1, "A", None), (2025, 1, "B", 2), (2025, 1, "D", None)]
    )
    state_log.record(batch_df.filter("team = 'B'"), 1)
    latest_df = state_log.overlay(batch_df, [*WEEK_KEY, "team"], Weeks.of(2025), 1)
    assert collect_sorted_rows(latest_df, "team", "yards", "changed") == [
        ("A", None, False),
        ("B", 2, True),
        ("C", None, False),
        ("D", None, True),
    ]


def test_reload_request_without_data_file_clears_week(spark, tmp_path, store, run):
    original_df = make_df(
        odd_feeds.STATS_SCHEMA, [line(week, "p1", 1) for week in (1, 2, 3)]
    )
    store.replace_present(METRICS, FeedMarts.of(original_df).metrics())
    reload_source = LandingZone(spark, tmp_path / "reloaded", feeds.RELOAD_SCHEMA)
    requests = [(week, datetime(2026, 1, week), 2025, week, week) for week in (1, 2)]

    def reload_and_collect_totals(request_rows):
        requests_df = make_df(odd_feeds.REQUESTS_SCHEMA, request_rows)
        jobs.stream_reloads(
            reload_source.stream, requests_df, store, run
        ).awaitTermination()
        return collect_sorted_rows(store.read(METRICS), "week", "team_total_yards")

    assert reload_and_collect_totals(requests[:1]) == [(2, 1), (3, 1)]
    reload_source.drop([line(1, "p1", 10, 1)])
    assert reload_and_collect_totals(requests[:1]) == [(1, 10), (2, 1), (3, 1)]
    assert reload_and_collect_totals(requests) == [(1, 10), (3, 1)]


def test_latest_reload_request_supersedes_late_rows_from_older_request(
    spark, tmp_path, store, run
):
    original_df = make_df(
        odd_feeds.STATS_SCHEMA, [line(week, "p1", 1) for week in (1, 2, 3)]
    )
    store.replace_present(METRICS, FeedMarts.of(original_df).metrics())
    requests = make_df(
        odd_feeds.REQUESTS_SCHEMA,
        [(1, datetime(2026, 1, 2), 2025, 1, 2), (2, datetime(2026, 1, 1), 2025, 1, 1)],
    )
    reload_source = LandingZone(spark, tmp_path / "reloaded", feeds.RELOAD_SCHEMA)
    for batch in (
        [line(1, "p1", 10, 1), line(3, "p1", 500, 1)],
        [line(1, "p1", 10, 1), line(1, "p2", 20, 1), line(1, "p3", 900, 2)],
    ):
        reload_source.drop(batch)
        jobs.stream_reloads(
            reload_source.stream, requests, store, run
        ).awaitTermination()
    assert collect_sorted_rows(store.read(METRICS), "week", "team_total_yards") == [
        (1, 30),
        (3, 1),
    ]

    updated_requests = requests.union(
        make_df(odd_feeds.REQUESTS_SCHEMA, [(3, datetime(2026, 1, 3), 2025, 1, 1)])
    )
    reload_source.drop([line(1, "p1", 10, 3)])
    jobs.stream_reloads(
        reload_source.stream, updated_requests, store, run
    ).awaitTermination()
    assert collect_sorted_rows(store.read(METRICS), "week", "team_total_yards") == [
        (1, 10),
        (3, 1),
    ]


def test_replay_delivers_each_row_once_across_batches(run, lines):
    df = make_df(odd_feeds.STATS_SCHEMA, lines)
    source = ReplaySource(df, feeds.STATS_SCHEMA)
    batch_sizes = []

    def record_batch_size(batch_df, _batch_id):
        batch_sizes.append(batch_df.count())

    replay_batches(
        lambda: run.start(source.stream, "append", record_batch_size), source
    )
    assert (
        len(batch_sizes) == 3
        and min(batch_sizes) > 0
        and sum(batch_sizes) == len(lines)
    )
