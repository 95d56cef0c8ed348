"""A directory of partitioned Parquet tables with idempotent overwrites by week.

Each table is plain Parquet that any reader can open, plus a ``_schema.json`` that records its
schema. Overwrites are idempotent but not transactional: a table supports one writer at a time,
and an interrupted write is recovered by rerunning it. The store also persists published SQL
views without requiring a metastore.
"""

from __future__ import annotations

import json
import logging
import random
from collections.abc import Callable, Iterable, Sequence
from typing import Literal

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from yardmart.model import LOADED_TABLES, SEASON_KEY, WEEK_KEY, Table
from yardmart.sources.files import AnyPath, Location
from yardmart.weeks import REGULAR_SEASON, Weeks

log = logging.getLogger(__name__)

DriftPolicy = Literal["fail", "recreate"]

_SCHEMA_FILE = "_schema.json"
_VIEW_FOLDER = "_views"
_STAGING_FOLDER = "_staging"
_STAGED_PARTITIONS = "_partitions.json"
# Session config key holding the root of the store whose tables and views are registered for SQL.
_OPEN_STORE_SETTING = "spark.yardmart.openStore"
# A task's output can be split across up to this many seasons without producing small files.
_SEASON_COUNT_THRESHOLD = 8


class StoreError(RuntimeError):
    """Raised when a store operation cannot be completed."""


class MissingTableError(StoreError):
    """Raised when a required table has not been loaded."""


class SchemaDriftError(StoreError):
    """Raised when incoming column names do not match the stored schema."""


class Store:
    """Reads and writes the tables under a root directory.

    A table is created on first write, and later writes are aligned to it by column name.
    ``on_drift`` controls what happens when the names differ: ``"fail"`` raises and leaves the
    table unchanged, while ``"recreate"`` adopts the incoming schema and drops all stored seasons.

    Overwrites rebalance the data so that each partition has few files. Pass ``gathered=True`` to
    skip that shuffle if the data is already clustered, with few table partitions per task. Files
    are compressed with Zstandard unless the session configures a Parquet codec.
    """

    def __init__(
        self, spark: SparkSession, root: AnyPath, on_drift: DriftPolicy = "fail"
    ) -> None:
        if on_drift not in ("fail", "recreate"):
            raise ValueError(f"on_drift is 'fail' or 'recreate', not {on_drift!r}.")
        self.spark = spark
        self.root = Location(spark, root)
        self.on_drift = on_drift

    @classmethod
    def open(cls, spark: SparkSession, root: AnyPath) -> Store:
        """Open the store and register its loaded tables and published views as temporary views.

        The views reflect later writes in this session, and tables not yet loaded appear empty.
        Reopen the store to see writes from other sessions.
        """
        store = cls(spark, root)
        if not store.root.exists():
            raise MissingTableError(f"There is no store at {root}; load it first.")
        spark.conf.set(_OPEN_STORE_SETTING, store.root.uri)
        for table in LOADED_TABLES:
            store._show_to_sql(table)
        for view_file in (store.root / _VIEW_FOLDER).children():
            name = view_file.name.removesuffix(".sql")
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {view_file.read_text()}"
            )
        return store

    def publish(self, name: str, view_sql: str) -> None:
        """Persist a view definition over the loaded tables, then :meth:`open` the store."""
        view_file = self.root / f"{_VIEW_FOLDER}/{name}.sql"
        if not view_file.exists() or view_file.read_text() != view_sql:
            view_file.write_text(view_sql)
        self.open(self.spark, self.root)

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return self._stored_schema(table) is not None

    def read(self, table: Table, weeks: Weeks | None = None) -> DataFrame:
        """Read the table's current data. ``weeks`` prunes partitions before files are listed."""
        schema = self._stored_schema(table)
        if schema is None:
            raise MissingTableError(
                f"{self.root} has no table {table.name}; load it first."
            )
        path = str(self._folder(table))
        reader = self.spark.read.schema(schema).option("basePath", path)
        if weeks is None:
            return reader.parquet(path).select(*schema.names)
        folders = [
            str(folder)
            for folder in self._folders_with(table, weeks)
            if folder.exists()
        ]
        df = reader.parquet(*folders).select(*schema.names)
        return df.filter(weeks.condition()) if "week" in schema.names else df

    def read_optional(
        self, table: Table, weeks: Weeks | None = None
    ) -> DataFrame | None:
        """Read the table, or return ``None`` if it does not exist."""
        return self.read(table, weeks) if self.has(table) else None

    def read_or_empty(self, table: Table, weeks: Weeks | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame with its declared schema if missing."""
        if self.has(table):
            return self.read(table, weeks)
        return self.spark.read.schema(table.schema).parquet()

    def replace_weeks(
        self, table: Table, df: DataFrame, weeks: Weeks, *, gathered: bool = False
    ) -> None:
        """Overwrite the given weeks with the matching rows of ``df``, clearing weeks with none.

        Input rows for other weeks are ignored, and other stored weeks are left unchanged.
        """
        self._replace(
            table, WEEK_KEY, list(weeks), df.filter(weeks.condition()), gathered
        )

    def clear_weeks(self, table: Table, weeks: Weeks) -> None:
        """Delete all rows for the given weeks."""
        self.replace_weeks(table, self.read_or_empty(table, Weeks()), weeks)

    def replace_seasons(
        self, table: Table, df: DataFrame, seasons: Sequence[int]
    ) -> None:
        """Like :meth:`replace_weeks`, but for a table partitioned by season only.

        Writes covering only a few seasons skip the shuffle, producing one file per task and season.
        """
        seasons_df = df.filter(col("season").isin(list(seasons)))
        partitions = [(season,) for season in seasons]
        self._replace(
            table,
            SEASON_KEY,
            partitions,
            seasons_df,
            len(partitions) <= _SEASON_COUNT_THRESHOLD,
        )

    def replace_present(
        self, table: Table, df: DataFrame, *, gathered: bool = False
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._overwrite(table, df if gathered else _rebalance_partitions(table, df))
        self._show_to_sql(table)

    def rewrite(
        self, table: Table, weeks: Weeks, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions containing ``weeks`` by applying ``transform`` to their rows.

        The stored rows are the only copy, so the output is fully staged before any are deleted.
        If the job fails after staging, the table's next rewrite completes this one first.
        """
        self._finish_rewrite(table)
        partitions = sorted({week[: len(table.partitioning)] for week in weeks})
        affected_weeks = (
            weeks if table.partitioning == WEEK_KEY else weeks.whole_seasons()
        )
        updated_df = transform(self.read_or_empty(table, affected_weeks))
        staging_dir = self._staging(table)
        updated_df.write.mode("overwrite").parquet(str(staging_dir))
        (staging_dir / _STAGED_PARTITIONS).write_text(json.dumps(partitions))
        self._finish_rewrite(table)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` without a shuffle, writing one file per task and table partition."""
        # Appends share a temporary output directory. A unique attempt ID prevents this write
        # from committing files left behind by a killed application.
        attempt_id = random.SystemRandom().randrange(1, 2**31)
        writer = self._writer(table, df).mode("append")
        writer.option("mapreduce.job.application.attempt.id", attempt_id).save()
        self._show_to_sql(table)

    def _show_to_sql(self, table: Table) -> None:
        """Create or refresh the table's temporary view if this store is open in the session."""
        if (
            table in LOADED_TABLES
            and self.spark.conf.get(_OPEN_STORE_SETTING, "") == self.root.uri
        ):
            self.read_or_empty(table).createOrReplaceTempView(table.name)

    def _staging(self, table: Table) -> Location:
        return self.root / f"{_STAGING_FOLDER}/{table.name}"

    def _finish_rewrite(self, table: Table) -> None:
        staging_dir = self._staging(table)
        if (partitions := (staging_dir / _STAGED_PARTITIONS).read_json()) is not None:
            staged_df = self.spark.read.parquet(str(staging_dir))
            self._replace(table, table.partitioning, partitions, staged_df)
            (staging_dir / _STAGED_PARTITIONS).write_text("")
            staged_df.limit(0).write.mode("overwrite").parquet(str(staging_dir))

    def _replace(
        self,
        table: Table,
        partition_cols: tuple[str, ...],
        partitions: Sequence[tuple[int, ...]],
        df: DataFrame,
        gathered: bool = False,
    ) -> None:
        if table.partitioning != partition_cols:
            raise StoreError(
                f"{table.name} is not split by {' and '.join(partition_cols)}."
            )
        # Dynamic overwrite skips partitions that receive no rows. File names are unique per write,
        # so a surviving old file identifies a stale partition without a second Spark job.
        folders = (
            [self._folder(table, key) for key in partitions] if self.has(table) else []
        )
        old_files = [(folder, next(folder.children(), None)) for folder in folders]
        skip_rebalance = gathered or len(partitions) <= 1
        self._overwrite(
            table, df if skip_rebalance else _rebalance_partitions(table, df)
        )
        for folder, old_file in old_files:
            if old_file is not None and old_file.exists():
                empty_df = self.read(table, Weeks()).drop(*partition_cols)
                empty_df.write.mode("overwrite").parquet(str(folder))
        self._show_to_sql(table)

    def _overwrite(self, table: Table, df: DataFrame) -> None:
        writer = self._writer(table, df).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").save()

    def _writer(self, table: Table, df: DataFrame) -> DataFrameWriter:
        schema = self._schema_for(table, df)
        aligned_df = (
            df if df.schema.simpleString() == schema.simpleString() else df.to(schema)
        )
        if table.order:
            aligned_df = aligned_df.sortWithinPartitions(
                *table.partitioning, *table.order
            )
        writer = aligned_df.write.format("parquet").option(
            "path", str(self._folder(table))
        )
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        return writer.option("compression", codec).partitionBy(*table.partitioning)

    def _schema_for(self, table: Table, df: DataFrame) -> StructType:
        """Return the write schema for ``df``, creating or recreating the table if needed."""
        table_dir = self._folder(table)
        stored_schema = self._stored_schema(table)
        if stored_schema is None:
            if any(table_dir.children()):
                raise StoreError(
                    f"{table_dir} holds files that are not a table of this store."
                )
        elif sorted(stored_schema.names) == sorted(df.columns):
            return stored_schema
        else:
            self._handle_drift(table, stored_schema, df)
        schema = df.schema.toNullable()
        (table_dir / _SCHEMA_FILE).write_text(schema.json())
        return schema

    def _handle_drift(
        self, table: Table, stored_schema: StructType, df: DataFrame
    ) -> None:
        added = [name for name in df.columns if name not in stored_schema.names]
        missing = [name for name in stored_schema.names if name not in df.columns]
        message = f"The columns for {table.name} changed (added: {added}, missing: {missing})."
        if self.on_drift == "fail":
            raise SchemaDriftError(message)
        log.warning("%s Recreating the table without its old rows.", message)
        writer = df.limit(0).write.partitionBy(*table.partitioning).mode("overwrite")
        writer.option("partitionOverwriteMode", "static").parquet(
            str(self._folder(table))
        )

    def _stored_schema(self, table: Table) -> StructType | None:
        schema_file = self._folder(table) / _SCHEMA_FILE
        schema_json = schema_file.read_text() if schema_file.exists() else ""
        return StructType.fromJson(json.loads(schema_json)) if schema_json else None

    def _folder(self, table: Table, partition_values: Iterable[int] = ()) -> Location:
        parts = [
            f"{column}={value}"
            for column, value in zip(table.partitioning, partition_values)
        ]
        return self.root / "/".join([table.name, *parts])

    def _folders_with(self, table: Table, weeks: Weeks) -> list[Location]:
        """Return the minimal set of partition directories covering the given weeks."""
        folders = []
        for season, week_numbers in weeks.by_season().items():
            if table.partitioning[:2] == WEEK_KEY and len(week_numbers) < len(
                REGULAR_SEASON
            ):
                folders += [
                    self._folder(table, (season, week)) for week in week_numbers
                ]
            else:
                folders.append(self._folder(table, (season,)))
        return folders


def _rebalance_partitions(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance by the partition columns to avoid small files and split skewed partitions."""
    return df.hint("rebalance", *table.partitioning)
