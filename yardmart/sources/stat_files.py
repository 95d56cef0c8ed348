"""Parse fetched player stats CSV files whose headers may differ.

The input has one row per fetched file: ``file_id``, ``season`` and the full ``content``. Each
header is resolved once into field positions, which are attached to the file's records. This
parses any mix of schemas in a single pass, without a shuffle and entirely within the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    get,
    least,
    lit,
    ltrim,
    nullifzero,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from yardmart.functions.csv import field_at, split_fields, text_lines
from yardmart.model import PLAYER_STATS, MEASURES
from yardmart.operators.normalize import STATS_ALIASES, PREFERRED_STATS_COLUMNS
from yardmart.weeks import REGULAR_SEASON

# The season comes from the fetch metadata and the total is derived, so neither is read from CSV.
_COLUMNS = [
    name
    for name in PLAYER_STATS.columns
    if name not in ("season", "player_total_yards_official")
]


def parse_player_stats(files_df: DataFrame) -> DataFrame:
    """Parse well-formed, regular-season records into raw player stats."""
    fields = col("fields")
    positions = col("positions")
    return (
        _explode_records(files_df)
        .filter(size(fields) == col("width"))
        .select(
            "season",
            *[field_at(fields, positions[name]).alias(name) for name in _COLUMNS],
        )
        .filter(_is_regular_week(col("week")))
        .withColumn("week", col("week").try_cast("int"))
    )


def find_malformed_records(files_df: DataFrame) -> DataFrame:
    """Return records from accepted files whose field count does not match the header."""
    return (
        _explode_records(files_df)
        .filter(size("fields") != col("width"))
        .select(
            "season",
            "file_id",
            "record_no",
            size("fields").alias("field_count"),
            col("width").alias("expected_field_count"),
            "record",
        )
    )


def find_rejected_files(files_df: DataFrame) -> DataFrame:
    """Return the rejected files, with a ``status`` of ``empty`` or ``no_week``."""
    return (
        _parse_files(files_df)
        .filter("status != 'accepted'")
        .select("season", "file_id", "status")
    )


def audit_files(files_df: DataFrame) -> DataFrame:
    """Return each file's status, record counts by outcome and missing measure columns."""

    def classify_record(fields: Column) -> Column:
        return (
            when(size(fields) != size("header"), "malformed")
            .when(
                _is_regular_week(field_at(fields, _header_position("week"))), "usable"
            )
            .otherwise("skipped")
        )

    def count_records(outcome: str) -> Column:
        matching = F.filter("outcomes", lambda x: x == outcome)
        return array_size(matching).cast("long").alias(f"{outcome}_records")

    is_accepted = col("status") == "accepted"
    outcomes = transform(transform("records", split_fields), classify_record)
    missing_measures = array_join(array_except(lit(sorted(MEASURES)), "header"), ",")
    classified_df = _parse_files(files_df).withColumn(
        "outcomes", when(is_accepted, outcomes)
    )
    return classified_df.select(
        "file_id",
        "status",
        size("records").cast("long").alias("records"),
        count_records("malformed"),
        count_records("usable"),
        count_records("skipped"),
        when(is_accepted, missing_measures).alias("missing_measures"),
    )


def _parse_files(files_df: DataFrame) -> DataFrame:
    """Split each file into ``header`` names and ``records``, and assign it a ``status``."""
    lines = col("lines")
    header = split_fields(get(lines, 0))
    status = (
        when(size(lines) == 0, "empty")
        .when(array_contains("header", "week"), "accepted")
        .otherwise("no_week")
    )
    content = coalesce("content", lit(""))
    return (
        files_df.select(
            "file_id", "season", _evaluate_once(text_lines(content)).alias("lines")
        )
        .withColumn("header", _evaluate_once(header))
        .withColumns({"records": F.slice(lines, 2, size(lines)), "status": status})
        .drop("lines")
    )


def _explode_records(files_df: DataFrame) -> DataFrame:
    """Explode accepted files into one row per record, with its ``fields`` and header positions."""
    positions = struct(*[_header_position(name).alias(name) for name in _COLUMNS])
    return (
        _parse_files(files_df)
        .filter("status = 'accepted'")
        .withColumns({"width": size("header"), "positions": positions})
        .select("*", posexplode("records").alias("records_before", "record"))
        .drop("header", "records")
        .withColumn("record_no", col("records_before") + 1)
        .withColumn("fields", _evaluate_once(split_fields(col("record"))))
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so that downstream filters do not recompute it."""
    return explode(array(expr))


def _header_position(name: str) -> Column:
    """Return the 1-based header position of a core column, or null if it is missing."""

    def find_position(field: str) -> Column:
        return nullifzero(array_position("header", field)).cast("int")

    alias_positions = [
        find_position(alias)
        for alias, target in STATS_ALIASES.items()
        if target == name
    ]
    first_position = (
        least(find_position(name), *alias_positions)
        if alias_positions
        else find_position(name)
    )
    preferred_positions = [
        find_position(field)
        for field, target in PREFERRED_STATS_COLUMNS.items()
        if target == name
    ]
    return coalesce(*preferred_positions, first_position)


def _is_regular_week(raw_week: Column) -> Column:
    """Check that the string contains only digits and is a regular-season week number."""
    return ltrim(raw_week, lit("0")).isin([str(week) for week in REGULAR_SEASON])
