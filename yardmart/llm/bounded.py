"""Size-bounded sampling and broadcast joins."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, getbit, pmod, shiftright, xxhash64

from yardmart.runtime import materialize_scratch_table

# Limits a broadcast to about 100 MB for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 2_000_000

_HASH_BUCKETS = 1 << 52


def sample_by_id(rows: DataFrame, size: int, total: int) -> DataFrame:
    """Sample up to ``size`` of ``total`` rows by hashing ``id``, in a deterministic order."""
    hash_bucket = pmod(xxhash64("id"), _HASH_BUCKETS)
    # Prefilter before the limit; otherwise every task would emit up to `size` candidate rows.
    fraction = min(1.0, (size + 6 * math.sqrt(size) + 20) / max(total, 1))
    return (
        rows.filter(hash_bucket < int(fraction * _HASH_BUCKETS))
        .orderBy(hash_bucket, "id")
        .limit(size)
    )


def materialize_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize a narrow numeric lookup table for joining to a wide table.

    Tables of at most ``MAX_BROADCAST_ROWS`` rows are broadcast to avoid shuffling the wide table.
    Larger ones fall back to a shuffle join.
    """
    lookup = materialize_scratch_table(rows)
    return broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup


def filter_by_ids(rows: DataFrame, key: str, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join wide rows to a column of integer ids, which may contain duplicates.

    The ids are encoded as a sparse bitmap with 64 consecutive ids per word. A corpus of 128 million
    consecutive ids can therefore be filtered without shuffling it, however many ids are listed.
    """
    bitmap = materialize_lookup_table(
        ids.toDF("id")
        .groupBy(expr("shiftright(bigint(id), 6) AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(id & 63))) AS bits"))
    )
    row_id = rows[key].cast("long")
    is_set = getbit(bitmap["bits"], row_id.bitwiseAND(63).cast("int")) == 1
    return rows.join(bitmap, (shiftright(row_id, 6) == bitmap["word"]) & is_set, how)
