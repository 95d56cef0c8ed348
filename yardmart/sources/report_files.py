"""Read and write Markdown reports, stored as one file per season and week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from yardmart.sources.files import AnyPath, Location
from yardmart.weeks import collect_calendar

_REPORT_PATH_PATTERN = r"season_(-?[0-9]+)/week_([0-9]{2})\.md$"


def write_report_files(reports_df: DataFrame, reports_dir: AnyPath) -> None:
    """Write each row's ``markdown`` to its ``path`` under ``reports_dir``, overwriting if present.

    Spark's text sink cannot set file names or omit the trailing newline, so reports are collected
    to the driver and written individually. There is only one per week, of at most 50 lines.
    """
    root = Location(reports_df.sparkSession, reports_dir)
    for report in collect_calendar(reports_df.select("path", "markdown")):
        (root / report.path).write_text(report.markdown)


def read_report_files(spark: SparkSession, reports_dir: AnyPath) -> DataFrame:
    """Read the reports into ``season``, ``week``, ``path`` and ``markdown`` columns."""
    input_paths = [str(reports_dir)] if Location(spark, reports_dir).exists() else []
    files_df = spark.read.text(
        input_paths,
        wholetext=True,
        pathGlobFilter="week_*.md",
        recursiveFileLookup=True,
    )
    path = col("_metadata.file_path")
    return files_df.filter(path.rlike(_REPORT_PATH_PATTERN)).select(
        regexp_extract(path, _REPORT_PATH_PATTERN, 1).cast("int").alias("season"),
        regexp_extract(path, _REPORT_PATH_PATTERN, 2).cast("int").alias("week"),
        regexp_extract(path, _REPORT_PATH_PATTERN, 0).alias("path"),
        col("value").alias("markdown"),
    )
