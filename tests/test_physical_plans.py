"""Check physical plan properties that determine whether a query scales on a cluster."""

import re

import pytest
from pyspark.sql.functions import input_file_name

from tests import league
from yardmart.model import PLAYER_STATS
from yardmart.operators.feed_marts import FeedMarts
from yardmart.operators.normalize import normalize_player_stats
from yardmart.plans.load import load_weeks
from yardmart.plans.pack import publish_view
from yardmart.plans.refresh import write_marts
from yardmart.queries import (
    analysis,
    audits,
    core,
    domains,
    ingestion,
    marts,
    rankings,
    reports,
)
from yardmart.runtime import session_settings
from yardmart.weeks import Weeks


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stored_plans(spark, plan_of, monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed during the test."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(plan_of(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return plans


@pytest.mark.parametrize(
    "query",
    [
        core.normalize_games,
        core.normalize_archive_stats,
        marts.team_week_insights,
        reports.insight_alerts,
        ingestion.stat_file_audit,
        ingestion.player_line_revisions,
        audits.grain_violations,
        audits.schedule_stats_reconciliation,
        audits.late_line_audit,
        analysis.game_box_scores,
        analysis.defense_yards_allowed,
        analysis.dependency_streaks,
        domains.shipment_period_mart,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(
    spark, odd_feeds, plan_of, stored_plans, query
):
    plan = "".join([plan_of(query(spark, odd_feeds)), *stored_plans])
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "query",
    [
        rankings.top_offenses_week,
        rankings.top_offenses_season_avg,
        rankings.most_consistent_week,
        rankings.most_balanced_week,
        rankings.biggest_wow_change,
        reports.report_dependency,
        reports.insight_bullets,
        analysis.player_season_leaders,
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, odd_feeds, plan_of, query
):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query(spark, odd_feeds)))


def test_feed_scan_uses_predicate_pushdown_and_column_pruning(
    spark, odd_feeds, plan_of
):
    plan = plan_of(marts.team_week_metrics(spark, odd_feeds))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(week,18\)", plan)
    assert not re.search("ReadSchema: .*(note|published_at)", plan)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2


@pytest.mark.parametrize(
    "query",
    [marts.team_week_insights, reports.insight_bullets, rankings.summary_pack_week],
)
def test_marts_scan_feed_once(spark, odd_feeds, plan_of, stored_plans, query):
    plans = [plan_of(query(spark, odd_feeds)), *stored_plans]
    assert len(re.findall("ReadSchema: .*player_display_name", "".join(plans))) == 1


def test_load_scans_player_stats_table_once(tmp_path, stored_plans):
    load_weeks(
        league.schedule(),
        league.stats(),
        league.SEASON,
        1,
        tmp_path,
        tmp_path / "reports",
    )
    assert len(re.findall("ReadSchema: .*player_id", "".join(stored_plans))) == 1


def test_weekless_schedule_is_exploded_after_shuffle(spark, odd_feeds, plan_of):
    plan = plan_of(core.normalize_weekless_schedule(spark, odd_feeds))
    assert re.findall(r"\(\d+\) (Exchange|Generate)", plan) == ["Exchange", "Generate"]


def test_file_content_is_split_only_once(spark, odd_feeds, plan_of):
    assert (
        plan_of(ingestion.quarantined_stat_records(spark, odd_feeds)).count(
            "array_remove"
        )
        == 1
    )


def test_week_filter_on_view_prunes_partitions(store, plan_of):
    write_marts(store, FeedMarts.of(league.stats()), Weeks.of(league.SEASON))
    plan = plan_of(publish_view(store).where(Weeks.of(league.SEASON, 3).condition()))
    partition_filters = re.findall("PartitionFilters: .*", plan)
    assert ["= 2025" in text for text in partition_filters] == [True, True, True]
    assert ["= 3)" in text for text in partition_filters] == [True, True, False]


def test_skewed_team_is_written_by_multiple_tasks(spark, store):
    skewed_df = spark.range(0, 80_000, numPartitions=8).selectExpr(
        "2025 AS season", "1 AS week", "'HUGE' AS team", "sha1(string(id)) AS player_id"
    )
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "300k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "100k",
    }
    with session_settings(spark, small_partition_conf):
        store.replace_present(PLAYER_STATS, normalize_player_stats(skewed_df))
    file_row_counts = (
        store.read(PLAYER_STATS).groupBy(input_file_name()).count().collect()
    )
    assert sum(row_count for _, row_count in file_row_counts) == 80_000
    assert max(row_count for _, row_count in file_row_counts) < 20_000
