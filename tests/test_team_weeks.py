"""Test that player stats are shuffled once, partition sizes are bounded and hot keys are split."""

import re

import pytest
from pyspark.sql.functions import count, expr, lit, spark_partition_id

from tests import league
from tests.support import assert_matches_sql, assert_same_rows
from yardmart.model import (
    INSIGHTS,
    PLAYER_STATS,
    LOADED_TABLES,
    METRICS,
    TEAM_WEEK_KEY,
    VOLATILITY,
)
from yardmart.operators import repeats, team_weeks
from yardmart.operators.feed_marts import FeedMarts
from yardmart.operators.marts import join_top_player, select_metrics, side_totals
from yardmart.operators.normalize import normalize_player_stats
from yardmart.plans import refresh
from yardmart.plans.ingest import load_player_stats
from yardmart.plans.load import load_weeks
from yardmart.plans.status import check_reports
from yardmart.quality import tables
from yardmart.queries import audits, core, loads, marts, reloads, streams
from yardmart.runtime import checkpoint, session_settings
from yardmart.sources.store import Store
from yardmart.weeks import Weeks


@pytest.fixture
def stats(spark):
    """Return two weeks of stats for 200 teams of ten players, with every row appearing twice."""
    return spark.range(8000, numPartitions=2).selectExpr(
        "2025 AS season",
        "int(id % 2 + 1) AS week",
        "concat('T', id DIV 2 % 200) AS team",
        "'OPP' AS opponent",
        "concat('P', id % 4000) AS player_id",
        "id % 50 AS passing_yards",
    )


@pytest.fixture
def written(monkeypatch):
    """Record the shuffles in the physical plan of each write, keyed by table name."""
    shuffles_by_table = {}
    original_writer = Store._writer

    def spy_writer(store, table, df):
        shuffles_by_table.setdefault(table.name, []).append(find_shuffles(df))
        return original_writer(store, table, df)

    monkeypatch.setattr(Store, "_writer", spy_writer)
    return shuffles_by_table


@pytest.fixture
def no_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_shuffles(df):
    return re.findall(r"\bExchange .*", get_physical_plan(df))


def get_compression_codecs(store, table):
    return {path.split(".")[-2] for path in store.read(table).inputFiles()}


def max_partition_size(df):
    partition_sizes = df.groupBy(spark_partition_id()).agg(
        count(expr("nullif(team, '')"))
    )
    return max(size for _, size in partition_sizes.collect())


def test_yard_totals_skip_map_side_aggregation_and_sort(stats):
    pre_shuffle_plan = get_physical_plan(FeedMarts.of(stats).yards()).split("Exchange")[
        -1
    ]
    assert not re.search("Aggregate|Sort", pre_shuffle_plan)


def test_metrics_are_correct_for_hot_keys(spark, odd_feeds, monkeypatch):
    monkeypatch.setattr(team_weeks, "_CROWD", 3)
    assert_matches_sql(
        marts.team_week_metrics(spark, odd_feeds), marts.METRICS_SQL, odd_feeds
    )


def test_insights_write_uses_one_shuffle(stats, store, written):
    refresh.write_marts(store, FeedMarts.of(stats), Weeks.of(2025))
    assert list(map(len, written[INSIGHTS.name])) == [1]


def test_top_player_is_correct_for_hot_keys(spark, odd_feeds, monkeypatch):
    monkeypatch.setattr(team_weeks, "_CROWD", 1)
    assert_matches_sql(
        marts.mart_team_week(spark, odd_feeds), marts.MART_SQL, odd_feeds
    )


def test_load_shuffles_player_stats_once(tmp_path, written):
    feeds = league.schedule(), league.stats()
    load_weeks(
        *feeds, league.SEASON, "1-3", tmp_path, tmp_path / "reports", until="core"
    )
    assert list(map(len, written[PLAYER_STATS.name])) == [1]


def test_partition_count_scales_with_row_count(stats, monkeypatch):
    monkeypatch.setattr(team_weeks, "_MOST_ROWS_PER_TASK", 200)
    normalized_df = normalize_player_stats(stats)
    assert normalized_df.count() == 4000
    assert max_partition_size(normalized_df) < 400


def test_hot_key_duplicates_are_removed_before_shuffle(stats, monkeypatch):
    monkeypatch.setattr(team_weeks, "_CROWD", 100)
    duplicates = (
        stats.filter("player_id = 'P1'")
        .selectExpr("*", "explode(sequence(1, 500))")
        .drop("col")
    )
    deduplicated_df = repeats.deduplicate_stats(stats.union(duplicates))
    assert "Aggregate" in get_physical_plan(deduplicated_df).split("Exchange")[-1]
    assert_same_rows(deduplicated_df, stats.distinct())


def test_stored_stats_input_splits_scale_with_row_count(stats, store, monkeypatch):
    load_player_stats(store, stats)
    min_partition_nums = []
    original_side_totals = refresh.marts.side_totals

    def spy_side_totals(df):
        min_partition_nums.append(
            store.spark.conf.get("spark.sql.files.minPartitionNum", None)
        )
        return original_side_totals(df)

    monkeypatch.setattr(team_weeks, "_MOST_ROWS_PER_TASK", 200)
    monkeypatch.setattr(refresh.marts, "side_totals", spy_side_totals)
    assert refresh.read_team_game_totals(store).count() == 400
    assert min_partition_nums == ["20"]


def test_stream_does_not_rebalance_new_rows(spark, odd_feeds, written):
    streams.stream_player_lines(spark, odd_feeds)
    assert len(written[PLAYER_STATS.name]) == 3
    assert "REBALANCE" not in str(written)


@pytest.mark.parametrize("crowd", [25, 50_000])
def test_find_new_rows_is_exact_with_and_without_hot_keys(stats, monkeypatch, crowd):
    monkeypatch.setattr(team_weeks, "_CROWD", crowd)
    stored_df = stats.filter("pmod(hash(player_id), 2) = 0").distinct()
    assert_same_rows(
        repeats.find_new_rows(stats, stored_df, TEAM_WEEK_KEY),
        stats.subtract(stored_df),
    )


def test_ingestion_uses_one_shuffle_and_writes_few_files(stats, store, written):
    load_player_stats(store, stats)
    assert list(map(len, written[PLAYER_STATS.name])) == [1]
    assert store.read(PLAYER_STATS).count() == 4000
    assert len(store.read(PLAYER_STATS).inputFiles()) <= 3


def test_team_game_totals_use_one_shuffle(stats):
    assert len(find_shuffles(FeedMarts.of(stats).totals())) == 1


@pytest.mark.parametrize("crowd", [1, 3, 50_000])
def test_team_game_totals_are_exact_with_and_without_hot_keys(
    spark, odd_feeds, monkeypatch, crowd
):
    feed = spark.read.parquet(f"{odd_feeds}/player_stats.parquet")
    expected = side_totals(normalize_player_stats(feed))
    monkeypatch.setattr(team_weeks, "_CROWD", crowd)
    totals = FeedMarts.of(feed).totals()
    assert sorted(totals.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_metrics_are_written_to_few_files_without_shuffle(stats, store, written):
    refresh.write_marts(store, FeedMarts.of(stats), Weeks.of(2025))
    assert written[METRICS.name] == [[]]
    assert store.read(METRICS).count() == 400
    assert len(store.read(METRICS).inputFiles()) <= 3


@pytest.mark.parametrize("seasons, regrouped", [(3, False), (20, True)])
def test_volatility_is_rebalanced_only_for_many_seasons(
    stats, store, written, seasons, regrouped
):
    history = stats.withColumn(
        "season", expr(f"explode(sequence(2001, {2000 + seasons}))")
    )
    refresh.write_marts(
        store, FeedMarts.of(history), Weeks.of(range(2001, 2001 + seasons))
    )
    assert ("REBALANCE" in str(written[VOLATILITY.name])) == regrouped
    assert store.read(VOLATILITY).count() == 400 * seasons


def test_game_columns_are_adjacent_in_shuffle_input(stats, monkeypatch):
    leading_columns = []

    def spy_by_team_week(df, *args):
        leading_columns.append(df.columns[:5])
        return team_weeks.by_team_week(df, *args)

    monkeypatch.setattr(repeats, "by_team_week", spy_by_team_week)
    FeedMarts.of(stats).totals()
    assert leading_columns == [["season", "week", "game_id", "team", "opponent"]]


@pytest.mark.parametrize(
    "settings, codec",
    [({}, "zstd"), ({"spark.sql.parquet.compression.codec": "snappy"}, "snappy")],
)
def test_marts_use_zstd_unless_session_overrides_codec(stats, store, settings, codec):
    with session_settings(store.spark, settings):
        refresh.write_marts(store, FeedMarts.of(stats), Weeks.of(2025))
    assert [
        get_compression_codecs(store, table)
        for table in (METRICS, INSIGHTS, VOLATILITY)
    ] == [{codec}] * 3


def test_top_player_join_adds_shuffle_only_for_hot_keys(
    stats, no_broadcasts, monkeypatch
):
    totals = checkpoint(FeedMarts.of(stats).totals())
    default_join = join_top_player(select_metrics(totals), totals)
    monkeypatch.setattr(team_weeks, "_CROWD", 0)
    skew_join = join_top_player(select_metrics(totals), totals)
    assert [len(find_shuffles(default_join)), len(find_shuffles(skew_join))] == [2, 3]
    assert default_join.columns == skew_join.columns
    assert_same_rows(default_join, skew_join)


def test_scheduled_runs_write_volatility_without_rebalance(spark, odd_feeds, written):
    loads.load_changed_weeks(spark, odd_feeds)
    assert "REBALANCE" not in str(written[VOLATILITY.name])


def test_reloaded_week_uses_zstd_alongside_existing_snappy_files(stats, store):
    with session_settings(
        store.spark, {"spark.sql.parquet.compression.codec": "snappy"}
    ):
        load_player_stats(store, stats)
    normalized_df = normalize_player_stats(stats)
    store.replace_weeks(PLAYER_STATS, normalized_df, Weeks.of(2025, 2), gathered=True)
    assert get_compression_codecs(store, PLAYER_STATS) == {"snappy", "zstd"}
    assert_same_rows(store.read(PLAYER_STATS), normalized_df)


def test_variant_candidates_exclude_scheduled_teams(spark, stats):
    schedule = spark.range(99).selectExpr(
        "2025 AS season",
        "1 AS week",
        "'T' || id AS home_team",
        "'T' || (id + 99) AS away_team",
    )
    all_stats = stats.union(stats.filter("team = 'T0'").withColumn("season", lit(2024)))
    unscheduled_df = all_stats.filter("season = 2024 OR team IN ('T198', 'T199')")
    assert_same_rows(
        tables.filter_variant_candidates(schedule, all_stats), unscheduled_df
    )


def test_finds_all_variants_above_broadcast_limit(spark, odd_feeds, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", 0)
    variants = audits.team_code_variants(spark, odd_feeds)
    assert_matches_sql(variants, audits.TEAM_CODE_VARIANTS_SQL, odd_feeds)


def test_load_compresses_all_tables_with_zstd(tmp_path):
    feeds = league.schedule(), league.stats()
    store = load_weeks(
        *feeds, league.SEASON, "1-3", tmp_path, tmp_path / "reports", until="marts"
    )
    assert [get_compression_codecs(store, table) for table in LOADED_TABLES] == [
        {"zstd"}
    ] * 5


def test_reload_impact_checkpoints_only_compared_columns(spark, odd_feeds):
    rdd_scans = re.findall(
        "Scan ExistingRDD.*", get_physical_plan(reloads.reload_impact(spark, odd_feeds))
    )
    assert rdd_scans
    assert not re.search("top_player_id|top_player_position|share", str(rdd_scans))


def test_resumed_load_writes_stats_and_volatility_without_extra_shuffle(
    spark, odd_feeds, written
):
    loads.backfill_resume(spark, odd_feeds)
    assert list(map(len, written[PLAYER_STATS.name])) == [1]
    assert "REBALANCE" not in str(written[VOLATILITY.name])


def test_dependency_flags_shuffle_team_games_and_top_players_once_each(
    spark, odd_feeds, no_broadcasts
):
    flags = marts.dependency_flag(spark, odd_feeds)
    assert len(find_shuffles(flags)) == 2
    assert_matches_sql(flags, marts.DEPENDENCY_FLAGS_SQL, odd_feeds)


def test_report_input_splits_scale_with_team_game_count(
    stats, store, tmp_path, monkeypatch
):
    max_partition_sizes = []
    original_weekly_reports = refresh.weekly_reports

    def spy_weekly_reports(weeks, metrics, insights, *args):
        max_partition_sizes.append(max_partition_size(insights))
        return original_weekly_reports(weeks, metrics, insights, *args)

    monkeypatch.setattr(team_weeks, "_MOST_ROWS_PER_TASK", 50)
    monkeypatch.setattr(refresh, "weekly_reports", spy_weekly_reports)
    weeks = Weeks.of(2025, "1-2")
    report_dir = tmp_path / "reports"
    refresh.write_marts(store, FeedMarts.of(stats), weeks)
    with session_settings(store.spark, {"spark.sql.files.minPartitionNum": "1"}):
        refresh.write_reports(store, weeks, report_dir)
        assert [
            report.stale for report in check_reports(store, report_dir).collect()
        ] == [False, False]
    assert len(max_partition_sizes) == 2
    assert max(max_partition_sizes) < 100
