"""Streaming writes to plain Parquet that can stop at any point without data loss or duplicates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lead, lit, row_number, struct
from pyspark.sql.streaming import StreamingQuery

from yardmart.model import WEEK_KEY, Table, build_schema
from yardmart.sources.files import AnyPath
from yardmart.sources.store import Store
from yardmart.weeks import Weeks


@dataclass(frozen=True)
class StreamRunConfig:
    """Checkpoint and state location and trigger interval for a streaming job.

    ``folder`` must be in shared storage and unique to this job; restarting with the same folder
    resumes the job. With an ``interval`` such as ``"5 minutes"`` the job runs until it is
    stopped. Without one it processes the available data and terminates.
    """

    folder: AnyPath
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``write_batch``, which must be idempotent.

        Each batch is cached, so its files are read once however often ``write_batch`` uses it.
        """

        def write_cached(batch_df: DataFrame, batch_id: int) -> None:
            try:
                write_batch(batch_df.persist(), batch_id)
            finally:
                batch_df.unpersist()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(write_cached)
            .start()
        )


class PartitionedStateLog:
    """A state log stored in the job's folder, partitioned by week and then by ``batch``.

    Parquet has no in-place updates, so an upsert rewrites the whole week. Reading the week's
    other rows from the target table would lose them if the job failed mid-overwrite. A batch
    never modifies entries from earlier batches, so the week can always be rebuilt from the log.
    Weeks unaffected by a batch are pruned before file listing.
    """

    def __init__(
        self,
        spark: SparkSession,
        run: StreamRunConfig,
        name: str,
        order: tuple[str, ...] = ("team",),
    ) -> None:
        self._store = Store(spark, run.folder)
        self._table = Table(name, build_schema(), (*WEEK_KEY, "batch"), order)

    def record(self, df: DataFrame, batch_id: int, *, gathered: bool = False) -> None:
        """Write a batch's rows to the log, overwriting any earlier attempt at the same batch.

        Set ``gathered`` to skip repartitioning when ``df`` is already partitioned by week.
        """
        entries_df = df.withColumn("batch", lit(batch_id).cast("long"))
        self._store.replace_present(self._table, entries_df, gathered=gathered)

    def read(self, weeks: Weeks) -> DataFrame | None:
        """Return all entries for ``weeks``, or ``None`` if the log has never been written."""
        return self._store.read_optional(self._table, weeks)

    def overlay(
        self, updates_df: DataFrame, key: Sequence[str], weeks: Weeks, batch_id: int
    ) -> DataFrame:
        """Merge ``updates_df`` with earlier entries for ``weeks`` and return the latest row per key.

        ``changed`` flags rows that this batch inserts or modifies. Only those need to be logged.
        """
        if (log_df := self.read(weeks)) is None:
            return updates_df.withColumn("changed", lit(True))
        latest_first = Window.partitionBy(*key).orderBy(desc("batch"))
        values = struct(*updates_df.drop(*key).columns)
        matches_previous = values.eqNullSafe(lead(values).over(latest_first))
        is_changed = (col("batch") == batch_id) & ~matches_previous
        return (
            log_df.filter(col("batch") < batch_id)
            .unionByName(updates_df.withColumn("batch", lit(batch_id)))
            .withColumns(
                {"age": row_number().over(latest_first), "changed": is_changed}
            )
            .filter("age = 1")
            .select(*updates_df.columns, "changed")
        )
