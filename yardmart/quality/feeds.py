"""Raw feed audits covering row counts, type coercion, arrival times and reload requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    expr,
    lit,
    to_date,
    when,
    zeroifnull,
)

from yardmart.functions.aggregates import sum_if
from yardmart.functions.numbers import has_fraction, is_number, whole_part
from yardmart.model import PLAYER_STATS, MEASURES, WEEK_KEY
from yardmart.operators.marts import has_both_teams
from yardmart.operators.normalize import (
    conform_games,
    conform_player_stats,
    cast_stats_columns,
    resolve_stats_columns,
)
from yardmart.operators.reloads import rejection_reason, get_effective_requests
from yardmart.operators.repeats import merge_duplicates
from yardmart.weeks import is_regular_season

_YARDS_COLUMN = "player_total_yards_official"


def audit_row_counts(stats: DataFrame) -> DataFrame:
    """Break down weekly raw row counts into out-of-range, duplicate, unassigned and counted rows."""
    typed_stats = cast_stats_columns(resolve_stats_columns(stats))
    copies = col("copies")
    in_range = coalesce(is_regular_season(), lit(False))
    is_unassigned = in_range & ~has_both_teams()
    is_counted = in_range & has_both_teams()
    return (
        merge_duplicates(typed_stats, PLAYER_STATS.columns, copies=count("*"))
        .groupBy(*WEEK_KEY)
        .agg(
            F.sum(copies).alias("raw_rows"),
            sum_if(~in_range, copies).alias("out_of_range_rows"),
            sum_if(in_range, copies - 1).alias("repeated_rows"),
            count_if(is_unassigned).alias("unassigned_lines"),
            count_if(is_counted).alias("counted_lines"),
            sum_if(is_unassigned, col(_YARDS_COLUMN)).alias("unassigned_yards"),
            sum_if(is_counted, col(_YARDS_COLUMN)).alias("counted_yards"),
        )
    )


def audit_coercion(stats: DataFrame) -> DataFrame:
    """Count values zeroed, truncated or preserved by integer coercion, per season and measure.

    Identical strings are grouped first so that each distinct value is parsed only once.
    """
    measures = [name for name in MEASURES if name in stats.columns]
    raw_value = col("text")
    frequency = col("count")
    category = (
        when(raw_value.isNull(), "null")
        .when(~is_number(raw_value), "junk")
        .when(has_fraction(raw_value), "cut")
        .otherwise("whole")
    )
    category_counts = [
        sum_if(col("kind") == name, frequency).alias(f"{name}_values")
        for name in ("null", "junk", "cut", "whole")
    ]
    return (
        stats.select("season", *[col(name).cast("string") for name in measures])
        .unpivot("season", measures, "measure", "text")
        .groupBy("season", "measure", "text")
        .count()
        .withColumns({"kind": category, "number": zeroifnull(whole_part(raw_value))})
        .groupBy("season", "measure")
        .agg(*category_counts, F.sum(col("number") * frequency).alias("total"))
    )


def count_late_arrivals(
    stats: DataFrame, schedule: DataFrame, load_delay_days: int = 2
) -> DataFrame:
    """Count player stat rows first published on or after their week's expected load date.

    The load date is the week's last game date plus ``load_delay_days``. Republishing a row never
    makes it late.
    """
    # Small enough to broadcast: at most 18 rows per season.
    load_dates = (
        conform_games(schedule)
        .filter("game_date IS NOT NULL")
        .groupBy(*WEEK_KEY)
        .agg(date_add(F.max("game_date"), load_delay_days).alias("load_day"))
    )
    is_late = to_date("first_published_at") >= col("load_day")
    agg_exprs = {
        "line_count": count("*"),
        "late_lines": count_if(is_late),
        "late_teams": count_distinct(when(is_late, col("team"))),
        "late_yards": sum_if(is_late, col(_YARDS_COLUMN)),
    }
    conformed_stats = conform_player_stats(stats, carry=["published_at"])
    weekly_summary = (
        merge_duplicates(
            conformed_stats,
            PLAYER_STATS.columns,
            first_published_at=F.min("published_at"),
        )
        .join(broadcast(load_dates), list(WEEK_KEY))
        .groupBy(*WEEK_KEY)
        .agg(*[agg_expr.alias(name) for name, agg_expr in agg_exprs.items()])
    )
    return load_dates.join(weekly_summary, list(WEEK_KEY), "left").fillna(
        0, list(agg_exprs)
    )


def daily_arrivals(stats: DataFrame) -> DataFrame:
    """Count raw rows by publication date and week. Supports batch and streaming input."""
    typed_stats = cast_stats_columns(
        resolve_stats_columns(stats, carry=["published_at"])
    )
    return (
        typed_stats.filter("published_at IS NOT NULL")
        .groupBy(to_date("published_at").alias("published_day"), *WEEK_KEY)
        .agg(
            count("*").alias("row_count"),
            count_if(~has_both_teams()).alias("unassigned_rows"),
            F.sum(_YARDS_COLUMN).alias("total_yards"),
            F.max("published_at").alias("last_published_at"),
        )
    )


def audit_reload_requests(requests: DataFrame, reloaded_rows: DataFrame) -> DataFrame:
    """Return the outcome of each reload request and how many of its rows were used.

    ``outcome`` is ``in_force``, ``partly_superseded`` or ``superseded`` for a valid request, and
    ``incomplete``, ``reversed`` or ``out_of_range`` for a rejected request.
    """
    effective_requests = get_effective_requests(requests).withColumn(
        "in_force", lit(True)
    )
    usage = (
        reloaded_rows.groupBy("request_id", *WEEK_KEY)
        .count()
        .join(effective_requests, ["request_id", *WEEK_KEY], "full")
        .groupBy("request_id")
        .agg(
            count("in_force").alias("weeks_in_force"),
            F.sum("count").alias("returned_rows"),
            sum_if(col("in_force"), col("count")).alias("used_rows"),
        )
    )
    usage_columns = usage.columns[1:]
    outcome = (
        when(rejection_reason().isNotNull(), rejection_reason())
        .when(col("weeks_in_force") == 0, "superseded")
        .when(expr("weeks_in_force <= last_week - first_week"), "partly_superseded")
        .otherwise("in_force")
    )
    return (
        requests.join(usage, "request_id", "left")
        .fillna(0, usage_columns)
        .withColumn("outcome", outcome)
        .select(
            "request_id", "season", "first_week", "last_week", "outcome", *usage_columns
        )
    )
