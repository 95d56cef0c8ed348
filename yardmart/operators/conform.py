"""Conform a loosely structured feed to a fixed schema, matching columns by name only.

These steps only project and filter, so Spark pipelines them with the scan of the feed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, zeroifnull
from pyspark.sql.types import DataType, StructField, StructType

from yardmart.functions.numbers import whole_part
from yardmart.functions.text import iso_date
from yardmart.model import DATE, TEXT, WEEK_KEY
from yardmart.weeks import REGULAR_SEASON, Weeks, is_regular_season


def prefer_columns(rows: DataFrame, preferred: Mapping[str, str]) -> DataFrame:
    """Replace each target column with its preferred source column, if the source exists.

    The whole column is replaced, not coalesced, so a null in the preferred column stays null.
    """
    for source_col, target_col in preferred.items():
        if source_col in rows.columns:
            rows = rows.drop(target_col).withColumnRenamed(source_col, target_col)
    return rows


def rename_aliases(rows: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename aliased columns to their canonical names. This may produce duplicate names."""
    return rows.toDF(*[aliases.get(name, name) for name in rows.columns])


def keep_leftmost(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the leftmost column matching each name (case-sensitive) and drop the rest."""
    columns = rows.columns
    selected_cols = [name for name in dict.fromkeys(names) if name in columns]
    if len({name.lower() for name in columns}) < len(columns):
        # Case-insensitive duplicates are ambiguous to Spark, so rename unused columns by position.
        selected_indices = {columns.index(name) for name in selected_cols}
        rows = rows.toDF(
            *[
                name if i in selected_indices else f"_unused_{i}"
                for i, name in enumerate(columns)
            ]
        )
    return rows.selectExpr(*[f"`{name}`" for name in selected_cols])


def stamp_period(rows: DataFrame, weeks: Weeks | None = None) -> DataFrame:
    """Add missing period columns and filter to ``weeks`` (default: all regular-season weeks).

    A feed without a ``season`` column is assigned the single requested season. A feed without
    a ``week`` column is replicated across all requested weeks.
    """
    dtypes = dict(rows.dtypes)
    if "season" not in dtypes:
        if weeks is None or len(weeks.seasons) != 1:
            raise ValueError(
                "A feed without a season column must be loaded for one named season."
            )
        rows = rows.withColumn("season", lit(weeks.seasons[0]))
    if "week" not in dtypes:
        week_numbers = REGULAR_SEASON if weeks is None else {week for _, week in weeks}
        rows = rows.withColumn(
            "week", explode(lit(sorted(week_numbers)).cast("array<int>"))
        )
    for name in WEEK_KEY:
        if dtypes.get(name) == "string":
            rows = rows.withColumn(name, col(name).try_cast("int"))
    return rows.filter(is_regular_season() if weeks is None else weeks.condition())


def coerce_measures(rows: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Cast measures to integers, truncating toward zero. Invalid, null or missing ones become 0."""
    dtypes = dict(rows.dtypes)

    def cast_to_long(name: str) -> Column:
        if name not in dtypes:
            return expr("0L")
        if dtypes[name] == "string":
            return zeroifnull(whole_part(col(name)))
        return expr(f"coalesce(try_cast(`{name}` AS BIGINT), 0L)")

    return rows.withColumns({name: cast_to_long(name) for name in measures})


def conform_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns. Missing columns and failed casts become null."""
    source_types = {field.name: field.dataType for field in rows.schema}
    casts = {
        field.name: _cast_field(field, source_types.get(field.name))
        for field in schema
        if source_types.get(field.name) != field.dataType
    }
    return rows.withColumns(casts).selectExpr(*[f"`{name}`" for name in schema.names])


def _cast_field(field: StructField, source_type: DataType | None) -> Column:
    if source_type is None:
        return lit(None).cast(field.dataType)
    if (source_type, field.dataType) == (TEXT, DATE):
        return iso_date(col(field.name))
    return col(field.name).try_cast(field.dataType)
