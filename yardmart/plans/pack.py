"""Publish a store's ``mart_team_week`` view and run the pack of ten queries against it."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from yardmart.model import (
    INSIGHTS,
    MART_COLUMNS,
    MART_VIEW,
    METRICS,
    TEAM_GAME_KEY,
    VOLATILITY,
    build_schema,
)
from yardmart.operators import leaderboards
from yardmart.operators.conform import conform_schema
from yardmart.operators.marts import join_marts
from yardmart.runtime import checkpoint, run_concurrently
from yardmart.sources.files import AnyPath
from yardmart.sources.store import MissingTableError, Store
from yardmart.weeks import Weeks

log = logging.getLogger(__name__)

_JOINED_SCHEMA = build_schema(
    **{
        field.name: field.dataType
        for table in (METRICS, INSIGHTS, VOLATILITY)
        for field in table.schema
    }
)

_VIEW_STATEMENT = f"""
SELECT {", ".join(f"metrics.{name}" if name in METRICS.columns else name for name in MART_COLUMNS)}
FROM {METRICS.name} AS metrics
LEFT JOIN {INSIGHTS.name} USING ({", ".join(TEAM_GAME_KEY)})
LEFT JOIN {VOLATILITY.name} USING ({", ".join(TEAM_GAME_KEY)})
"""


def read_joined_marts(store: Store) -> DataFrame:
    """Join the stored metrics, insights and volatility, with nulls for missing values."""
    marts = [store.read(table) for table in (INSIGHTS, VOLATILITY) if store.has(table)]
    return conform_schema(join_marts(store.read(METRICS), *marts), _JOINED_SCHEMA)


def publish_view(store: Store) -> DataFrame:
    """Publish the ``mart_team_week`` view and return its current rows. Requires stored metrics.

    The view only needs publishing once: it reflects later loads, and other sessions can access
    it through ``Store.open``.
    """
    if not store.has(METRICS):
        raise MissingTableError(
            f"{store.root} has no table {METRICS.name}; load it first."
        )
    store.publish(MART_VIEW, _VIEW_STATEMENT)
    return store.spark.table(MART_VIEW)


@dataclass(frozen=True)
class PackQuery:
    """A ranking query with its value column and scope (one week or a whole season)."""

    ranking: Callable[[DataFrame], DataFrame]
    value: str
    whole_season: bool = False

    @property
    def name(self) -> str:
        """The name used to look up the query and label its results."""
        return self.ranking.__name__


PACK = (
    PackQuery(leaderboards.top_offenses_week, "team_total_yards"),
    PackQuery(
        leaderboards.top_offenses_season_avg, "avg_total_yards", whole_season=True
    ),
    PackQuery(leaderboards.most_consistent_week, "rolling_std_total_yards"),
    PackQuery(leaderboards.most_volatile_week, "rolling_std_total_yards"),
    PackQuery(leaderboards.high_dependency_week, "top_player_share"),
    PackQuery(leaderboards.most_balanced_week, "pass_share"),
    PackQuery(leaderboards.one_dimensional_week, "pass_share"),
    PackQuery(leaderboards.top_player_impact_week, "top_player_share"),
    PackQuery(leaderboards.biggest_wow_change, "wow_change", whole_season=True),
    PackQuery(leaderboards.summary_pack_week, "team_total_yards"),
)


class PackError(RuntimeError):
    """Raised when one or more queries in a pack fail."""


@dataclass(frozen=True)
class PackRun:
    """The materialized results of successful queries and the exceptions of failed ones."""

    results: dict[PackQuery, DataFrame]
    failures: dict[PackQuery, Exception]

    def raise_failures(self) -> None:
        """Raise a single ``PackError`` listing all failed queries, if any."""
        if self.failures:
            details = "".join(
                f"\n- {query.name}: {error}" for query, error in self.failures.items()
            )
            raise PackError(
                f"{len(self.failures)} of the pack's queries failed:{details}"
            )

    def gathered(self) -> DataFrame:
        """Union all results into a DataFrame of ``query_name``, ``rank``, ``team`` and ``value``."""
        labeled_results = [
            rows.select(
                lit(query.name).alias("query_name"),
                "rank",
                "team",
                col(query.value).cast("double").alias("value"),
            )
            for query, rows in self.results.items()
        ]
        return reduce(DataFrame.union, labeled_results)


def get_pack_queries(*names: str) -> list[PackQuery]:
    """Look up pack queries by name, or return all ten if no names are given."""
    queries_by_name = {query.name: query for query in PACK}
    unknown_names = [name for name in names if name not in queries_by_name]
    if unknown_names:
        raise ValueError(
            f"The pack has no query {unknown_names[0]!r}; it has {', '.join(queries_by_name)}."
        )
    return [queries_by_name[name] for name in names or queries_by_name]


def run_pack(
    spark: SparkSession,
    store_path: AnyPath,
    season: int,
    week: int,
    queries: Sequence[PackQuery] = PACK,
) -> PackRun:
    """Refresh the view and run the queries concurrently; a failure does not stop the others.

    Each result is checkpointed to shared storage so that execution errors are also caught here.
    Raises ``MissingTableError`` if the store has no metrics table.
    """
    target_week = Weeks.of(season, week)
    view = publish_view(Store(spark, store_path))
    season_rows = checkpoint(view.filter(col("season") == season))

    def try_run_query(query: PackQuery) -> DataFrame | Exception:
        try:
            input_rows = (
                season_rows
                if query.whole_season
                else season_rows.filter(target_week.condition())
            )
            return checkpoint(query.ranking(input_rows))
        except Exception as error:
            log.error("Query %s failed: %s", query.name, error)
            return error

    outcomes = run_concurrently(
        spark, *[partial(try_run_query, query) for query in queries]
    )
    outcomes_by_query = dict(zip(queries, outcomes))
    return PackRun(
        results={
            query: rows
            for query, rows in outcomes_by_query.items()
            if isinstance(rows, DataFrame)
        },
        failures={
            query: error
            for query, error in outcomes_by_query.items()
            if isinstance(error, Exception)
        },
    )
