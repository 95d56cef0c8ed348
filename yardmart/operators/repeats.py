"""Deduplication operators that are cheaper than a plain ``distinct()`` or ``subtract()``.

Duplicates of a row whose measures are all zero cannot affect a sum. Such rows (e.g. for reserve
players) are common and skewed toward a few teams, so it is cheaper not to track their identity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from yardmart.model import TEAM_WEEK_KEY, WEEK_KEY
from yardmart.operators.team_weeks import PARTITION_COLUMN, by_team_week
from yardmart.runtime import checkpoint

# Broadcasting this many hashed keys takes a few tens of megabytes.
MAX_BROADCAST_KEYS = 2_000_000
_HASH_COLUMNS = ("hash_1", "hash_2")


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Apply ``distinct()`` to rows packed into one struct, which is much faster for wide rows."""
    return rows.select(struct("*").alias("row")).distinct().select("row.*")


def merge_duplicates(
    rows: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate on ``columns``, computing the named aggregates over each group of duplicates."""
    return (
        rows.groupBy(struct(*columns).alias("row"))
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .select("row.*", *aggregates)
    )


def deduplicate_stats(lines: DataFrame) -> DataFrame:
    """Deduplicate rows that have a season, week and team, clustering them by week for writing."""
    return by_team_week(
        lines,
        _deduplicate_within_partitions,
        lambda skewed: distinct_rows(skewed).hint("rebalance", *WEEK_KEY),
    )


def deduplicate_for_sum(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    aggregate: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
) -> DataFrame:
    """Project rows to keys and measures so that sums count each distinct row once.

    ``keys`` must include season, week and team. Each team-week lands in one partition, so partial
    aggregation reduces it to one row. Rows with no nonzero measure have their detail columns
    nulled, so that skewed groups of them collapse before the shuffle.

    If ``aggregate`` is given, return its sums, clustered by week. It must group by team, week and
    the extra columns passed to it, which avoids a separate shuffle for the aggregation.
    """
    masked = _mask_zero_row_details(rows, keys, measures)
    if aggregate is None:
        return by_team_week(
            masked, _deduplicate_within_partitions, distinct_rows
        ).select(*keys, *measures)
    return by_team_week(
        masked,
        lambda partitioned: aggregate(
            _deduplicate_within_partitions(partitioned), [PARTITION_COLUMN]
        ),
        lambda skewed: aggregate(distinct_rows(skewed), []).hint(
            "rebalance", *WEEK_KEY
        ),
    )


def hash_detail_columns(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Project rows to keys, measures and a 128-bit hash of the remaining columns.

    The hash is null for rows with no nonzero measure. Already hashed rows keep their hash.
    """
    if set(_HASH_COLUMNS) <= set(rows.columns):
        return rows.select(*keys, *measures, *_HASH_COLUMNS)
    detail_columns = [
        col(name) for name in rows.columns if name not in (*keys, *measures)
    ]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*detail_columns, *(column.isNull() for column in detail_columns)]
    hashes = [
        when(_has_nonzero_amount(measures), xxhash64(lit(salt), *hash_inputs)).alias(
            name
        )
        for salt, name in enumerate(_HASH_COLUMNS, 1)
    ]
    return rows.select(*keys, *measures, *hashes)


def fingerprint_rows(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return keys, measures and a 128-bit detail hash for the rows with a nonzero measure."""
    return hash_detail_columns(rows, keys, measures).filter(
        _has_nonzero_amount(measures)
    )


def prefilter_stored_rows(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return stored rows whose key hash matches an incoming row. ``keys`` must include ``team``.

    The incoming team range is pushed down to the scan. A small enough set of hashes is broadcast,
    dropping unmatched rows before any shuffle. The key count only selects the join strategy, so
    an approximation is sufficient.
    """
    key_hash = xxhash64(*keys).alias("cluster")
    incoming_hashes = incoming.select(key_hash).distinct()
    key_stats = incoming.agg(
        approx_count_distinct(key_hash), F.min("team"), F.max("team")
    )
    key_count, min_team, max_team = key_stats.first()
    in_range = stored.filter(
        col("team").between(min_team, max_team) | col("team").isNull()
    )
    incoming_hashes = (
        broadcast(incoming_hashes)
        if key_count <= MAX_BROADCAST_KEYS
        else incoming_hashes
    )
    return (
        in_range.select("*", key_hash)
        .join(incoming_hashes, "cluster", "semi")
        .drop("cluster")
    )


def find_new_rows(
    incoming: DataFrame, stored: DataFrame, cluster_keys: Sequence[str]
) -> DataFrame:
    """Return the distinct ``incoming`` rows missing from ``stored``, using null-safe equality.

    If ``cluster_keys`` covers the team-week key, the output is clustered by week as in
    :func:`deduplicate_stats`. ``stored`` is scanned once.
    """
    has_team_week_key = set(TEAM_WEEK_KEY) <= set(cluster_keys)
    candidates = prefilter_stored_rows(stored, incoming, cluster_keys).select(
        *incoming.columns
    )
    if has_team_week_key:
        # Avoid rescans: `by_team_week` reads its input to count, to repartition and to handle skew.
        candidates = checkpoint(candidates)
    combined = candidates.withColumn("seen", lit(True)).union(
        incoming.select("*", lit(False))
    )

    def select_unseen(rows: DataFrame, *group_columns: str) -> DataFrame:
        grouped = rows.groupBy(*group_columns, struct(*incoming.columns).alias("row"))
        return (
            grouped.agg(F.max("seen").alias("seen")).filter("NOT seen").select("row.*")
        )

    if not has_team_week_key:
        return select_unseen(combined)
    return by_team_week(
        combined,
        lambda rows: select_unseen(rows, PARTITION_COLUMN),
        lambda skewed: select_unseen(skewed).hint("rebalance", *WEEK_KEY),
    )


def _mask_zero_row_details(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    # Preserve column order: the game columns compress better in a shuffle when adjacent.
    detail_columns = [name for name in rows.columns if name not in (*keys, *measures)]
    is_nonzero = _has_nonzero_amount(measures)
    return rows.withColumns(
        {name: when(is_nonzero, col(name)) for name in detail_columns}
    )


def _deduplicate_within_partitions(rows: DataFrame) -> DataFrame:
    row_struct = struct(*rows.drop(PARTITION_COLUMN).columns).alias("row")
    return (
        rows.select(PARTITION_COLUMN, row_struct)
        .distinct()
        .select(PARTITION_COLUMN, "row.*")
    )


def _has_nonzero_amount(measures: Iterable[str]) -> Column:
    return expr(" OR ".join(f"`{name}` != 0" for name in measures))
