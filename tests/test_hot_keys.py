"""Data skew tests: with one team as a hot key, results stay exact and partitions stay balanced."""

import random
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import count, lag, spark_partition_id

from tests.odd_feeds import STATS_SCHEMA
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
)
from yardmart.analysis.dependency import dependency_streaks
from yardmart.operators import hot_keys
from yardmart.operators.marts import with_trend
from yardmart.queries import analysis, marts
from yardmart.runtime import session_settings


def max_partition_share(df):
    counts_df = df.groupBy(spark_partition_id()).agg(count(df.columns[-1]))
    sizes = [size for _, size in collect_sorted_rows(counts_df)]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def hot_feeds(tmp_path_factory):
    rng = random.Random(9)
    opponents = [
        "".join(chars) for length in range(5) for chars in product("AB/", repeat=length)
    ]
    rows = [
        {
            "season": 2025,
            "week": week,
            "team": "TBD",
            "opponent_team": opponent,
            "player_id": "p1" if week < 4 else "p2",
            "passing_yards": rng.choice([10, 20, 30, 40, 0]),
        }
        for week, opponent in product([1, 2, 4], opponents)
    ]
    data_dir = tmp_path_factory.mktemp("hot-feeds")
    pq.write_table(
        make_arrow_table(STATS_SCHEMA, rows), data_dir / "player_stats.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "query, statement",
    [
        (marts.rolling_volatility, marts.VOLATILITY_SQL),
        (marts.period_change, marts.PERIOD_CHANGES_SQL),
        (analysis.dependency_streaks, analysis.DEPENDENCY_STREAKS_SQL),
    ],
    ids=["volatility", "change", "streaks"],
)
def test_queries_match_reference_sql_on_skewed_data(spark, hot_feeds, query, statement):
    assert_matches_sql(query(spark, hot_feeds), statement, hot_feeds)


@pytest.mark.parametrize("reach", [1, 3])
def test_lag_columns_match_window_lag_with_small_buckets(spark, monkeypatch, reach):
    monkeypatch.setattr(hot_keys, "_MIN_STRETCH", 1)
    df = spark.range(600).selectExpr(
        "id % 3 AS owner", "id", "nullif(id % 7, 0) AS value"
    )
    lag_names = [f"back_{offset}" for offset in range(1, reach + 1)]
    window = Window.partitionBy("owner").orderBy("id")
    lags = {
        name: lag("value", offset).over(window)
        for offset, name in enumerate(lag_names, 1)
    }
    assert_same_rows(
        hot_keys.with_lag_columns(df, "value", lag_names, ["owner"], ["id"]),
        df.withColumns(lags),
    )


def test_bucketing_splits_hot_key_but_not_small_groups_and_preserves_lag(spark):
    df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, -1, nullif(id DIV 6, 5)) AS owner", "id", "id % 11 AS value"
    )
    bucketed_df = df.withColumn(
        "stretch", hot_keys.range_bucket_id(df, ["owner"], ["id"])
    )
    assert bucketed_df.filter("owner = -1").select("stretch").distinct().count() > 20
    assert bucketed_df.filter("stretch IS NULL").count() > 5000
    assert_same_rows(
        hot_keys.with_lag_columns(df, "value", ["back"], ["owner"], ["id"]),
        df.withColumn(
            "back", lag("value").over(Window.partitionBy("owner").orderBy("id"))
        ),
    )


@pytest.fixture
def huge_team(spark):
    return spark.range(50_000).selectExpr(
        "2025 AS season",
        "1 AS week",
        "concat('TBD', id DIV 50000) AS team",
        "concat('ONE LEAGUE FOR ALL ', id) AS opponent",
        "id % 500 AS team_total_yards",
    )


def test_trend_distributes_hot_key_across_partitions(spark, huge_team):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert max_partition_share(with_trend(huge_team)) < 0.25


def test_hot_key_streak_is_detected_across_small_buckets(huge_team):
    bucket_id = hot_keys.range_bucket_id(
        huge_team, ["team", "season"], ["week", "opponent"]
    )
    bucket_sizes_df = (
        huge_team.select(bucket_id.alias("stretch")).groupBy("stretch").count()
    )
    assert max(size for _, size in collect_sorted_rows(bucket_sizes_df)) < 2500
    flagged_df = huge_team.selectExpr(
        "*",
        "true AS high_dependency_flag",
        "'p1' AS top_player_id",
        "0.5D AS top_player_share",
    )
    assert collect_sorted_rows(dependency_streaks(flagged_df)) == [
        (2025, "TBD0", 1, "p1", 1, 1, 50_000, 0.5)
    ]


def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "id"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = hot_keys.join_lookup(df, df.groupBy("key").count(), ["key"], "left")
        assert (
            max_partition_share(joined_df.selectExpr("nullif(id + count, -1) AS both"))
            < 0.25
        )
