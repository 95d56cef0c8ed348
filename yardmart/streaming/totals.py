"""Running totals over a stream of stat lines, deduplicated however late a duplicate arrives."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from yardmart.model import TEAM_GAME_KEY, WEEK_KEY
from yardmart.operators.marts import measure_sums
from yardmart.operators.repeats import (
    distinct_rows,
    fingerprint_rows,
    hash_detail_columns,
    prefilter_stored_rows,
    find_new_rows,
)
from yardmart.runtime import cached
from yardmart.streaming.sinks import PartitionedStateLog, StreamRunConfig
from yardmart.weeks import Weeks


class RunningTotals:
    """Running ``sums`` and the minimum of each expression in ``min_exprs``, grouped by ``key``.

    One state log holds a fingerprint of each row already counted, and another holds each batch's
    partial aggregates per key. Spark's state store is not used, and duplicate rows are combined
    before the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        run: StreamRunConfig,
        sums: Mapping[str, str],
        key: Sequence[str] = TEAM_GAME_KEY,
        **min_exprs: Column,
    ) -> None:
        self._seen = PartitionedStateLog(spark, run, "seen")
        self._added = PartitionedStateLog(spark, run, "added")
        self._sums = sums
        self._key = key
        self._least = min_exprs

    def narrowed(self, df: DataFrame) -> DataFrame:
        """Project ``df`` to the columns :meth:`add` needs, reducing the size of cached batches."""
        return (
            df if self._least else hash_detail_columns(df, self._key, list(self._sums))
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> Weeks:
        """Add a batch to the totals and return the affected weeks. Idempotent on retry."""
        weeks = Weeks.found_in(batch_df)
        fingerprints_df = fingerprint_rows(batch_df, self._key, list(self._sums))
        if (seen_df := self._seen.read(weeks)) is None:
            new_df = distinct_rows(fingerprints_df).hint("rebalance", *WEEK_KEY)
        else:
            new_df = find_new_rows(
                fingerprints_df, seen_df.filter(col("batch") < batch_id), self._key
            )
        min_inputs_df = batch_df.withColumns(self._least).select(
            *self._key, *self._least
        )
        partial_totals_df = (
            min_inputs_df.unionByName(
                new_df.select(*self._key, *self._sums), allowMissingColumns=True
            )
            .groupBy(*self._key)
            .agg(
                *[zeroifnull(F.sum(name)).alias(name) for name in self._sums],
                *self._minima(),
            )
        )
        with cached(new_df):
            self._added.record(partial_totals_df, batch_id)
            self._seen.record(new_df, batch_id, gathered=True)
        return weeks

    def current(self, weeks: Weeks, only: DataFrame | None = None) -> DataFrame | None:
        """Return the totals for ``weeks``, or ``None`` before the first batch.

        ``only`` holds a subset of the key columns and restricts the result to matching keys.
        """
        if (partial_totals_df := self._added.read(weeks)) is None:
            return None
        if only is not None:
            partial_totals_df = prefilter_stored_rows(
                partial_totals_df, only, only.columns
            )
        return partial_totals_df.groupBy(*self._key).agg(
            *measure_sums(self._sums), *self._minima()
        )

    def _minima(self) -> list[Column]:
        return [F.min(name).alias(name) for name in self._least]
