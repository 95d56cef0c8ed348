"""Check each built-in query against its reference SQL."""

import pytest

from tests.support import assert_matches_sql, data_folder
from yardmart.queries import (
    analysis,
    audits,
    core,
    domains,
    estimates,
    ingestion,
    loads,
    marts,
    rankings,
    reloads,
    reports,
    streams,
    views,
)
from yardmart.queries.catalog import discover_queries

SQL_BY_QUERY = {
    loads.backfill_weeks: loads.JOINED_MARTS_SQL,
    loads.load_week: loads.MART_TO_DATE_SQL,
    loads.load_changed_weeks: loads.SCHEDULED_RUNS_SQL,
    views.mart_view_across_loads: views.VIEW_STAGES_SQL,
    loads.backfill_resume: loads.INVENTORY_SQL,
    loads.backfill_archive: loads.ARCHIVE_MART_SQL,
    loads.sink_create_aligned: loads.ALL_GAMES_SQL,
    loads.sink_replace_season: loads.REBUILT_VOLATILITY_SQL,
    reloads.reload_corrected_weeks: reloads.CORRECTED_MART_SQL,
    reloads.sink_replace_week: reloads.CORRECTED_PLAYER_STATS_SQL,
    reloads.sink_reports: reloads.REPORTS_AFTER_CORRECTIONS_SQL,
    reloads.reload_impact: reloads.MART_CHANGES_SQL,
    reloads.reload_request_audit: reloads.REQUEST_OUTCOMES_SQL,
    reloads.stale_mart_weeks: reloads.STALE_WEEKS_SQL,
    ingestion.ingest_stat_files: ingestion.FILE_PLAYER_STATS_SQL,
    ingestion.stat_file_audit: ingestion.FILE_AUDIT_SQL,
    ingestion.quarantined_stat_records: ingestion.MALFORMED_RECORDS_SQL,
    ingestion.consolidate_player_history: ingestion.PLAYER_HISTORY_SQL,
    ingestion.upsert_latest_player_lines: ingestion.LATEST_PLAYER_STATS_SQL,
    ingestion.player_line_revisions: ingestion.STAT_REVISIONS_SQL,
    core.scan_schedule: core.REGULAR_SCHEDULE_SQL,
    core.scan_player_stats: core.REGULAR_STATS_SQL,
    core.rename_aliases: core.RENAMED_SCHEDULE_SQL,
    core.prefer_display_name: core.FULL_NAME_STATS_SQL,
    core.drop_repeated_columns: core.RESOLVED_ARCHIVE_SQL,
    core.coerce_measures: core.ARCHIVE_MEASURES_SQL,
    core.stamp_period: core.EXPLODED_SCHEDULE_SQL,
    core.conform_schema: core.CONFORMED_SCHEDULE_SQL,
    core.fallback_game_id: core.SCHEDULE_ROWS_WITH_IDS_SQL,
    core.distinct_rows: core.DISTINCT_SCHEDULE_ROWS_SQL,
    core.official_totals: core.OFFICIAL_TOTALS_SQL,
    core.normalize_games: core.GAMES_SQL,
    core.normalize_weekless_schedule: core.ARCHIVE_GAMES_SQL,
    core.normalize_player_stats: core.PLAYER_STATS_SQL,
    core.normalize_archive_stats: core.ARCHIVE_PLAYER_STATS_SQL,
    marts.team_week_metrics: marts.METRICS_SQL,
    marts.top_player: marts.TOP_PLAYERS_SQL,
    marts.pass_share: marts.PASS_SHARES_SQL,
    marts.join_top_player: marts.METRICS_WITH_TOP_PLAYER_SQL,
    marts.top_player_share: marts.TOP_PLAYER_SHARES_SQL,
    marts.dependency_flag: marts.DEPENDENCY_FLAGS_SQL,
    marts.team_week_insights: marts.INSIGHTS_SQL,
    marts.rolling_volatility: marts.VOLATILITY_SQL,
    marts.join_volatility_opponent: marts.VOLATILITY_WITH_OPPONENT_SQL,
    marts.period_change: marts.PERIOD_CHANGES_SQL,
    marts.season_average: marts.SEASON_AVERAGES_SQL,
    marts.mart_team_week: marts.MART_SQL,
    rankings.top_offenses_week: rankings.TOP_OFFENSES_SQL,
    rankings.top_offenses_season_avg: rankings.TOP_SEASON_AVERAGES_SQL,
    rankings.most_consistent_week: rankings.MOST_CONSISTENT_SQL,
    rankings.most_volatile_week: rankings.MOST_VOLATILE_SQL,
    rankings.high_dependency_week: rankings.HIGH_DEPENDENCY_SQL,
    rankings.most_balanced_week: rankings.MOST_BALANCED_SQL,
    rankings.one_dimensional_week: rankings.ONE_DIMENSIONAL_SQL,
    rankings.top_player_impact_week: rankings.TOP_PLAYER_IMPACT_SQL,
    rankings.biggest_wow_change: rankings.BIGGEST_CHANGES_SQL,
    rankings.summary_pack_week: rankings.WEEK_SUMMARY_SQL,
    rankings.period_slice: rankings.CURRENT_MART_SQL,
    rankings.query_pack_run: rankings.PACK_RESULTS_SQL,
    reports.report_top_offenses: reports.TOP_OFFENSE_LINES_SQL,
    reports.report_pass_heavy: reports.PASS_HEAVY_LINES_SQL,
    reports.report_run_heavy: reports.RUN_HEAVY_LINES_SQL,
    reports.report_dependency: reports.DEPENDENCY_LINES_SQL,
    reports.report_consistency: reports.CONSISTENCY_LINES_SQL,
    reports.insight_high_dependency: reports.HIGH_DEPENDENCY_BULLETS_SQL,
    reports.insight_pass_heavy: reports.PASS_HEAVY_BULLETS_SQL,
    reports.insight_run_heavy: reports.RUN_HEAVY_BULLETS_SQL,
    reports.insight_consistent: reports.CONSISTENT_BULLETS_SQL,
    reports.insight_bullets: reports.BULLETS_SQL,
    reports.insight_alerts: reports.ALERTS_SQL,
    reports.weekly_report: reports.REPORTS_SQL,
    audits.load_accounting: audits.LOAD_ACCOUNTING_SQL,
    audits.grain_violations: audits.GRAIN_VIOLATIONS_SQL,
    audits.schedule_stats_reconciliation: audits.UNMATCHED_TEAM_GAMES_SQL,
    audits.team_code_variants: audits.TEAM_CODE_VARIANTS_SQL,
    audits.pass_receive_reconciliation: audits.PASS_RECEIVE_GAPS_SQL,
    audits.measure_coercion_audit: audits.COERCION_AUDIT_SQL,
    audits.late_line_audit: audits.LATE_ARRIVALS_SQL,
    analysis.game_box_scores: analysis.BOX_SCORES_SQL,
    analysis.season_standings: analysis.STANDINGS_SQL,
    analysis.team_season_profile: analysis.SEASON_PROFILES_SQL,
    analysis.season_to_date_ranking: analysis.SEASON_TO_DATE_SQL,
    analysis.defense_yards_allowed: analysis.YARDS_ALLOWED_SQL,
    analysis.player_season_leaders: analysis.SEASON_LEADERS_SQL,
    analysis.dependency_by_position: analysis.DEPENDENCY_BY_POSITION_SQL,
    analysis.dependency_streaks: analysis.DEPENDENCY_STREAKS_SQL,
    domains.event_log_period_mart: domains.EVENT_MART_SQL,
    domains.shipment_period_mart: domains.SHIPMENT_MART_SQL,
    streams.stream_player_lines: core.PLAYER_STATS_SQL,
    streams.stream_team_week_insights: marts.INSIGHTS_SQL,
    streams.stream_rolling_volatility: streams.TRENDS_SQL,
    streams.stream_week_reloads: streams.CORRECTED_METRICS_SQL,
    streams.stream_game_box_scores: analysis.BOX_SCORES_SQL,
    streams.stream_arrival_monitor: streams.DAILY_ARRIVALS_SQL,
    estimates.comparable_team_groups: estimates.TEAM_GROUPS_SQL,
}

# Together these queries cover every feed. The generated files have their own data quality issues.
GENERATED_FEED_QUERIES = [
    core.normalize_games,
    core.normalize_weekless_schedule,
    rankings.summary_pack_week,
    reloads.sink_reports,
    ingestion.consolidate_player_history,
    ingestion.stat_file_audit,
    audits.late_line_audit,
    analysis.game_box_scores,
    analysis.dependency_streaks,
    domains.event_log_period_mart,
    domains.shipment_period_mart,
]


@pytest.mark.parametrize("query", list(SQL_BY_QUERY))
def test_query_matches_sql_on_edge_case_feeds(spark, odd_feeds, query):
    assert_matches_sql(query(spark, odd_feeds), SQL_BY_QUERY[query], odd_feeds)


@pytest.mark.parametrize("query", GENERATED_FEED_QUERIES)
def test_query_matches_sql_on_generated_feeds(spark, query):
    data_dir = data_folder("sf0.01")
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


def test_only_estimate_queries_lack_reference_sql():
    queries_without_sql = [
        query for query in discover_queries().values() if query not in SQL_BY_QUERY
    ]
    assert {query.__module__ for query in queries_without_sql} == {estimates.__name__}
