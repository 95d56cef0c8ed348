"""Streaming sources for feeds that arrive as Parquet files in a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yardmart.model import INT, LONG, MEASURES, TEXT, TIMESTAMP, build_schema
from yardmart.sources.files import AnyPath

# Columns read by the streaming jobs. Input files may contain additional columns.
STATS_SCHEMA = build_schema(
    season=INT,
    week=INT,
    game_id=TEXT,
    team=TEXT,
    opponent_team=TEXT,
    player_id=TEXT,
    player_display_name=TEXT,
    position=TEXT,
    **dict.fromkeys(MEASURES, INT),
    published_at=TIMESTAMP,
)
RELOAD_SCHEMA = StructType([*build_schema(request_id=LONG), *STATS_SCHEMA])
SCHEDULE_SCHEMA = build_schema(
    season=INT, week=INT, home_team=TEXT, away_team=TEXT, home_score=INT, away_score=INT
)


def watch_folder(
    spark: SparkSession,
    landing_dir: AnyPath,
    schema: StructType,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files from a directory, at most ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(landing_dir))
