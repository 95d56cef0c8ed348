"""Queries against the published view across loads and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from yardmart.plans.load import load_weeks, reload_weeks
from yardmart.plans.pack import publish_view
from yardmart.queries.inputs import (
    CURRENT_SEASON,
    CURRENT_WEEK,
    game_schedule,
    player_stats,
    create_store_before_current_week,
)
from yardmart.queries.marts import MART_SQL
from yardmart.queries.reloads import CORRECTED_MART_SQL
from yardmart.runtime import create_scratch_folder
from yardmart.sources.feeds import read_table
from yardmart.sources.store import Store
from yardmart.weeks import LAST_WEEK

_WEEK_SUMMARY_SQL = """
SELECT season, week, count(*) AS row_count, CAST(sum(team_total_yards) AS BIGINT) AS total_yards,
    CAST(sum(top_player_yards) AS BIGINT) AS top_yards,
    avg(rolling_std_total_yards) AS avg_rolling_std
FROM mart_team_week
GROUP BY season, week
"""


def mart_view_across_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the view once and return its weekly summary at three stages.

    The view is queried after publishing, after a load, and from a new session after corrections.
    """
    schedule = game_schedule(spark, sf_dir)
    stats = player_stats(spark, sf_dir)
    store, reports_dir = create_store_before_current_week(spark, sf_dir)
    results_dir = create_scratch_folder(spark)

    def write_summary(session: SparkSession, stage: int) -> None:
        summary_df = session.sql(_WEEK_SUMMARY_SQL).select(
            lit(stage).alias("stage"), "*"
        )
        summary_df.write.mode("append").parquet(str(results_dir))

    publish_view(store)
    write_summary(spark, 1)
    load_weeks(
        schedule,
        stats,
        CURRENT_SEASON,
        f"{CURRENT_WEEK}-{LAST_WEEK}",
        store.root,
        reports_dir,
    )
    write_summary(spark, 2)
    requests = read_table(spark, sf_dir, "reload_requests")
    reload_weeks(
        schedule,
        requests,
        read_table(spark, sf_dir, "reload_stats"),
        store,
        reports_dir,
    )
    write_summary(Store.open(spark.newSession(), str(store.root)).spark, 3)
    return spark.read.parquet(str(results_dir))


def _stage_sql(stage: int, load_filter: str, mart_sql: str) -> str:
    return f"""
    SELECT {stage} AS stage, * FROM (
        WITH loaded AS (SELECT * FROM player_stats WHERE {load_filter}),
        player_stats AS (SELECT * FROM loaded),
        mart_team_week AS ({mart_sql})
        {_WEEK_SUMMARY_SQL}
    )
    """


VIEW_STAGES_SQL = " UNION ALL ".join(
    [
        _stage_sql(1, f"(season, week) < ({CURRENT_SEASON}, {CURRENT_WEEK})", MART_SQL),
        _stage_sql(2, f"season <= {CURRENT_SEASON}", MART_SQL),
        _stage_sql(3, f"season <= {CURRENT_SEASON}", CORRECTED_MART_SQL),
    ]
)
