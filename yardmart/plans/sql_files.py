"""Run user-supplied SQL files against a store, continuing after failures."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession

from yardmart.plans.pack import PackError, publish_view
from yardmart.runtime import checkpoint
from yardmart.sources.files import AnyPath, Location
from yardmart.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SqlFileResult:
    """The result of one SQL file: materialized ``rows`` if it passed, otherwise a ``reason``."""

    name: str
    status: Literal["passed", "empty", "failed"]
    rows: DataFrame | None = None
    reason: str | None = None


def run_sql_files(
    spark: SparkSession,
    store_path: AnyPath,
    path: AnyPath,
    parameters: Mapping[str, Any] | None = None,
) -> list[SqlFileResult]:
    """Refresh the view, then run one UTF-8 file, or a folder's ``.sql`` files in name order.

    Each file contains one statement, where ``:name`` binds a parameter using its Python type.
    Each result is checkpointed to shared storage so that execution errors are also caught here.
    Raises ``MissingTableError`` if the store has no metrics table, and ``ValueError`` if no SQL
    files are found.
    """
    location = Location(spark, path)
    if location.is_file():
        files = [location]
    else:
        files = [
            child
            for child in location.children()
            if child.name.endswith(".sql") and child.is_file()
        ]
    if not files:
        raise ValueError(f"There is no .sql file at {location}.")
    publish_view(Store(spark, store_path))
    return [_run_file(file, dict(parameters or {})) for file in sorted(files, key=str)]


def raise_failures(results: Sequence[SqlFileResult]) -> None:
    """Raise a single ``PackError`` with the reason for each empty or failed file, if any."""
    if failures := [result for result in results if result.status != "passed"]:
        details = "".join(f"\n- {result.name}: {result.reason}" for result in failures)
        raise PackError(f"{len(failures)} of {len(results)} SQL files failed:{details}")


def _run_file(file: Location, parameters: dict[str, Any]) -> SqlFileResult:
    try:
        if statement := file.read_text().removeprefix("\ufeff").strip():
            rows = checkpoint(file.spark.sql(statement, parameters))
            return SqlFileResult(file.name, "passed", rows)
        result = SqlFileResult(
            file.name, "empty", reason="The file holds no statement."
        )
    except Exception as error:
        result = SqlFileResult(
            file.name, "failed", reason=str(error).strip().partition("\n")[0]
        )
    log.warning("%s did not pass: %s", result.name, result.reason)
    return result
