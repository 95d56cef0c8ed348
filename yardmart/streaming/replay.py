"""Replay recorded feeds through a streaming job to backfill its table or test on historical data."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from yardmart.runtime import create_scratch_folder
from yardmart.streaming.feeds import watch_folder

NUM_REPLAY_BATCHES = 3


class ReplaySource:
    """A source that stages a DataFrame as files and moves them to its landing folder in batches.

    Rows are copied in order, without a shuffle. ``stream`` reads the landing folder.
    """

    def __init__(
        self, df: DataFrame, schema: StructType, num_batches: int = NUM_REPLAY_BATCHES
    ) -> None:
        spark = df.sparkSession
        scratch_dir = create_scratch_folder(spark)
        staging_dir = scratch_dir / "waiting"
        self._landing = scratch_dir / "landing"
        min_files = num_batches * spark.sparkContext.defaultParallelism
        rows_per_file = max(math.ceil(df.count() / min_files), 1)
        df.to(schema).write.option("maxRecordsPerFile", rows_per_file).parquet(
            str(staging_dir)
        )
        files = sorted(staging_dir.children(), key=str)
        bounds = [
            math.ceil(len(files) * i / num_batches) for i in range(num_batches + 1)
        ]
        self._deliveries = [
            files[start:end] for start, end in zip(bounds, bounds[1:]) if start < end
        ]
        self._landing.make_folder()
        self.stream = watch_folder(spark, self._landing, schema)

    @property
    def finished(self) -> bool:
        """Whether every file has been delivered."""
        return not self._deliveries

    def deliver(self) -> None:
        """Move the next batch of files, if any, into the landing folder."""
        for file in self._deliveries.pop(0) if self._deliveries else ():
            file.move_into(self._landing)


def replay_batches(
    start_query: Callable[[], StreamingQuery], *sources: ReplaySource
) -> None:
    """Run a job once per batch of files, so that it stops and resumes from its checkpoint.

    ``start_query`` must start the job on the sources' streams without a trigger interval.
    """
    while not all(source.finished for source in sources):
        for source in sources:
            source.deliver()
        query = start_query()
        try:
            query.awaitTermination()
        finally:
            query.stop()
