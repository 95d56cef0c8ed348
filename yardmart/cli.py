"""Command-line interface. Each command is a function whose docstring is its help text."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import re
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from yardmart.model import PLAYER_STATS
from yardmart.plans import changes, ingest, load, pack, refresh, sql_files, status
from yardmart.queries.catalog import discover_queries
from yardmart.runtime import start_session
from yardmart.sources.feeds import FORMATS, read_feed
from yardmart.sources.store import Store, StoreError
from yardmart.streaming import feeds, jobs
from yardmart.streaming.sinks import StreamRunConfig
from yardmart.weeks import Weeks

Command = Callable[[SparkSession, Namespace], None]
Option = tuple[tuple[str, ...], dict[str, Any]]

_STATS_STREAM_JOBS = {
    "lines": jobs.stream_lines,
    "insights": jobs.stream_insights,
    "trends": jobs.stream_trends,
    "arrivals": jobs.stream_arrivals,
}


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load the schedule and statistics for the given weeks into the store, and write reports."""
    load.load_weeks(
        read_feed(spark, args.schedule, args.format),
        read_feed(spark, args.stats, args.format),
        args.season,
        args.weeks,
        args.store,
        args.reports,
        run_id=args.run_id,
        until=args.until,
        on_drift=args.on_drift,
    )


def _update(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load the weeks that have new rows since the last update."""
    new_row_counts = changes.load_changes(
        read_feed(spark, args.schedule, args.format),
        read_feed(spark, args.stats, args.format),
        args.store,
        args.reports,
        args.before,
    )
    print(
        f"Loaded {len(new_row_counts)} weeks, which had {sum(new_row_counts.values())} new rows."
    )


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Reload the corrected weeks listed in a Parquet table of reload requests."""
    weeks = load.reload_weeks(
        read_feed(spark, args.schedule),
        read_feed(spark, args.requests),
        read_feed(spark, args.stats),
        Store(spark, args.store),
        args.reports,
    )
    print(f"Reloaded {len(weeks)} weeks: {weeks.by_season()}")


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest a Parquet table of fetched CSV files into the core player table."""
    ingest.ingest_files(Store(spark, args.store), read_feed(spark, args.files))


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert published statistics, keeping the latest row per player and game."""
    ingest.upsert_latest_stats(Store(spark, args.store), read_feed(spark, args.stats))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Recompute metrics, insights and volatility from the stored player statistics."""
    refresh.refresh_weeks(Store(spark, args.store), Weeks.of(args.season, args.weeks))


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write weekly reports from the current contents of the store."""
    refresh.write_reports(
        Store(spark, args.store), Weeks.of(args.season, args.weeks), args.reports
    )


def _run_query_pack(spark: SparkSession, args: Namespace) -> None:
    """Run all ten analysis queries, or a subset, for one week."""
    run = pack.run_pack(
        spark, args.store, args.season, args.week, pack.get_pack_queries(*args.only)
    )
    for query, df in run.results.items():
        _write_or_show(query.name, df.orderBy("rank"), args)
    run.raise_failures()


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL against the view mart_team_week and the loaded tables."""
    parameters = {name: _parse_param_value(value) for name, value in args.param}
    if re.search(r"\s", args.statement) and not args.statement.endswith((".sql", "/")):
        pack.publish_view(Store(spark, args.store))
        _write_or_show("result", spark.sql(args.statement, parameters), args)
        return
    results = sql_files.run_sql_files(spark, args.store, args.statement, parameters)
    for result in results:
        if result.rows is not None:
            is_single_file = args.statement.endswith(result.name)
            _write_or_show(
                "result" if is_single_file else result.name.removesuffix(".sql"),
                result.rows,
                args,
            )
    sql_files.raise_failures(results)


def _parse_param_value(text: str) -> Any:
    """Parse a parameter as JSON, such as 3, 0.5, true or "007", falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _show_status(spark: SparkSession, args: Namespace) -> None:
    """Show the store's table inventory and any stale weeks and reports."""
    store = Store(spark, args.store)
    _write_or_show(
        "inventory",
        status.build_inventory(store).orderBy("table_name", "season", "week"),
        args,
    )
    if store.has(PLAYER_STATS):
        _write_or_show(
            "stale_weeks",
            status.find_stale_weeks(store).orderBy("season", "week"),
            args,
        )
    if args.reports:
        stale_reports = status.check_reports(store, args.reports).filter("stale")
        _write_or_show(
            "stale_reports", stale_reports.select("path").orderBy("path"), args
        )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Update a table by streaming Parquet statistics files from a directory."""
    stats = feeds.watch_folder(spark, args.stats, feeds.STATS_SCHEMA)
    run_config = StreamRunConfig(args.state, args.interval)
    _STATS_STREAM_JOBS[args.table](
        stats, Store(spark, args.store), run_config
    ).awaitTermination()


def _stream_reloads(spark: SparkSession, args: Namespace) -> None:
    """Stream corrected weeks from a directory and apply them to the stored metrics."""
    jobs.stream_reloads(
        feeds.watch_folder(spark, args.stats, feeds.RELOAD_SCHEMA),
        read_feed(spark, args.requests),
        Store(spark, args.store),
        StreamRunConfig(args.state, args.interval),
    ).awaitTermination()


def _stream_box_scores(spark: SparkSession, args: Namespace) -> None:
    """Update box scores by streaming from the schedule and statistics directories."""
    jobs.stream_box_scores(
        feeds.watch_folder(spark, args.schedule, feeds.SCHEDULE_SCHEMA),
        feeds.watch_folder(spark, args.stats, feeds.STATS_SCHEMA),
        Store(spark, args.store),
        StreamRunConfig(args.state, args.interval),
    ).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a directory of feeds."""
    _write_or_show(args.name, discover_queries()[args.name](spark, args.feeds), args)


def _write_or_show(name: str, df: DataFrame, args: Namespace) -> None:
    """Write the full result as Parquet under ``--output`` if set; otherwise show the first rows."""
    if args.output:
        df.write.parquet(f"{args.output}/{name}")
    else:
        print(name)
        df.show(args.rows, truncate=False)


def _option(*names: str, **kwargs: Any) -> Option:
    return names, kwargs


def _path(name: str, help_text: str, required: bool = True) -> Option:
    return _option(f"--{name}", required=required, metavar="PATH", help=help_text)


_STORE_OPTION = _path("store", "folder of the stored tables")
_REPORTS_OPTION = _path("reports", "folder of the Markdown reports")
_SCHEDULE_OPTION = _path("schedule", "file or folder of the schedule")
_STATS_OPTION = _path("stats", "file or folder of the player statistics")
_REQUESTS_OPTION = _path("requests", "file or folder of the reload requests")
_FORMAT_OPTION = _option(
    "--format", choices=FORMATS, default="parquet", help="format of both feeds"
)
_WEEK_OPTIONS = [
    _option("--season", type=int, nargs="+", required=True, help="one or more seasons"),
    _option(
        "--weeks",
        "--week",
        required=True,
        help="a week such as 3, or a range such as 1-6",
    ),
]
_STREAM_OPTIONS = [
    _STATS_OPTION,
    _STORE_OPTION,
    _path("state", "shared folder in which this job alone keeps its progress"),
    _option(
        "--interval",
        help="such as '5 minutes'; by default, take what has arrived and end",
    ),
]
_OUTPUT_OPTIONS = [
    _path(
        "output",
        "write each result as a new Parquet table in this folder",
        required=False,
    ),
    _option(
        "--rows", type=int, default=20, help="rows to print when there is no --output"
    ),
]

_COMMANDS: dict[str, tuple[Command, list[Option]]] = {
    "load": (
        _load,
        [
            _SCHEDULE_OPTION,
            _STATS_OPTION,
            *_WEEK_OPTIONS,
            _STORE_OPTION,
            _REPORTS_OPTION,
            _FORMAT_OPTION,
            _option(
                "--run-id", help="skip the stages that a run of this id has finished"
            ),
            _option(
                "--until",
                choices=load.STAGES,
                default=load.STAGES[-1],
                help="last stage",
            ),
            _option(
                "--on-drift",
                choices=("fail", "recreate"),
                default="fail",
                help="what to do with a table whose columns differ; recreate drops all its rows",
            ),
        ],
    ),
    "update": (
        _update,
        [
            _SCHEDULE_OPTION,
            _STATS_OPTION,
            _STORE_OPTION,
            _REPORTS_OPTION,
            _FORMAT_OPTION,
            _option(
                "--before",
                type=datetime.fromisoformat,
                help="ignore lines from this time on",
            ),
        ],
    ),
    "reload": (
        _reload,
        [
            _SCHEDULE_OPTION,
            _REQUESTS_OPTION,
            _STATS_OPTION,
            _STORE_OPTION,
            _REPORTS_OPTION,
        ],
    ),
    "ingest": (
        _ingest,
        [_path("files", "table with one row per fetched file"), _STORE_OPTION],
    ),
    "merge": (_merge, [_STATS_OPTION, _STORE_OPTION]),
    "refresh": (_refresh, [*_WEEK_OPTIONS, _STORE_OPTION]),
    "report": (_report, [*_WEEK_OPTIONS, _STORE_OPTION, _REPORTS_OPTION]),
    "pack": (
        _run_query_pack,
        [
            _STORE_OPTION,
            _option("--season", type=int, required=True),
            _option("--week", type=int, required=True),
            _option(
                "--only", nargs="+", default=[], metavar="QUERY", help="run just these"
            ),
            *_OUTPUT_OPTIONS,
        ],
    ),
    "sql": (
        _run_sql,
        [
            _option(
                "statement", help="a statement, a .sql file or a folder of such files"
            ),
            _STORE_OPTION,
            _option(
                "--param",
                nargs=2,
                action="append",
                default=[],
                metavar=("NAME", "VALUE"),
                help="a number, true, false or text for the marker :NAME",
            ),
            *_OUTPUT_OPTIONS,
        ],
    ),
    "status": (
        _show_status,
        [
            _STORE_OPTION,
            _path("reports", "check these too", required=False),
            *_OUTPUT_OPTIONS,
        ],
    ),
    "stream": (
        _stream,
        [_option("table", choices=_STATS_STREAM_JOBS), *_STREAM_OPTIONS],
    ),
    "stream-reloads": (_stream_reloads, [_REQUESTS_OPTION, *_STREAM_OPTIONS]),
    "stream-box-scores": (_stream_box_scores, [_SCHEDULE_OPTION, *_STREAM_OPTIONS]),
    "query": (
        _run_query,
        [
            _option(
                "name",
                choices=discover_queries(),
                metavar="NAME",
                help="as `list` shows it",
            ),
            _path("feeds", "folder with one Parquet table per feed"),
            *_OUTPUT_OPTIONS,
        ],
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="yardmart", description="Weekly football analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for names, kwargs in options:
            subparser.add_argument(*names, **kwargs)
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("yardmart").setLevel(logging.INFO)
    command, _ = _COMMANDS[args.command]
    try:
        command(start_session(), args)
    except (ValueError, StoreError, pack.PackError) as error:
        print(f"yardmart {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
