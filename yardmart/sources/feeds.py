"""Batch readers for the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Reader options by file format. CSV columns are read as strings because normalization casts them.
# Mismatched CSV headers raise an error here; use `stat_files` for files with differing headers.
FORMATS: dict[str, dict[str, str]] = {
    "parquet": {},
    "orc": {},
    "json": {},
    "csv": {"header": "true", "escape": '"', "enforceSchema": "false"},
}


def read_feed(
    spark: SparkSession, path: str, file_format: str = "parquet", **options: str
) -> DataFrame:
    """Read a raw file or directory. The feed layout is detected later from the column names."""
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown feed format {file_format!r}; choose from {', '.join(FORMATS)}."
        )
    return (
        spark.read.format(file_format)
        .options(**(FORMATS[file_format] | options))
        .load(path)
    )


def read_table(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the feed directory."""
    return read_feed(spark, f"{feed_dir}/{name}.parquet")
