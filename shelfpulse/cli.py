"""Run a shelfpulse job or predefined query.

Specify a table as a path, or as db:TABLE:KEY[,KEY...] with --connection. Specify a topic as a path
or kafka://HOST:PORT/NAME. Timestamps are ISO 8601 in UTC, and durations are in seconds. Specify a
feature view by its built-in name or the path to its JSON definition.
"""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from types import UnionType
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.jobs import (
    end_to_end,
    features,
    loading,
    monitoring,
    pricing,
    stats,
    topics,
    training,
)
from shelfpulse.operators.features import FEATURE_VIEWS, FeatureView
from shelfpulse.plans.catalog import run_query
from shelfpulse.session import build_session
from shelfpulse.sources.database import Connection, DatabaseTable, scan_query
from shelfpulse.sources.locations import materialize_parquet
from shelfpulse.streaming import capture, closed_windows, demand, wall_clock
from shelfpulse.streaming import features as live_features
from shelfpulse.streaming import monitoring as live_monitoring
from shelfpulse.streaming import pricing as live_pricing

COMMANDS = (
    loading.load_products,
    loading.load_orders,
    loading.seed_database,
    capture.capture_changes,
    capture.deliver_orders,
    capture.mirror_orders,
    topics.audit_topic,
    stats.backfill_stats,
    stats.rebuild_stats,
    stats.verify_stats,
    stats.query_features,
    scan_query,
    demand.keep_product_stats,
    demand.keep_stats_without_resends,
    demand.keep_stats_by_order_time,
    closed_windows.emit_closed_windows,
    wall_clock.emit_wall_clock_windows,
    wall_clock.keep_live_stats,
    features.snapshot_orders,
    features.materialize_features,
    features.materialize_new_loads,
    features.refresh_features,
    features.historical_features,
    features.retrieve_features,
    live_features.push_online_features,
    live_features.push_feature_rows,
    live_features.answer_feature_requests,
    training.train_model,
    training.tune_model,
    training.list_latest_runs,
    pricing.serve_prices,
    pricing.price_catalog,
    live_pricing.answer_price_requests,
    live_pricing.keep_window_prices,
    live_pricing.price_from_live_demand,
    monitoring.drift_report,
    monitoring.publish_drift_report,
    monitoring.retrain_on_drift,
    live_monitoring.watch_topic_health,
    live_monitoring.watch_request_drift,
    end_to_end.orders_to_prices,
    run_query,
)

OPTION_HELP = {
    "allowed_lateness": "seconds after a window's end during which its orders still count",
    "avg": "truncate or exact",
    "baseline": "table of the features that the model was trained on",
    "batch_size": "most files or Kafka messages in one batch",
    "bounds": "values of the first dividing column at which to cut the read",
    "data_dir": "folder that holds the shop's tables",
    "delay": "seconds for which a window stays open after its end",
    "depths": "tree depths to try",
    "end": "last event time to take",
    "every": "run on, with a batch this often, such as '5 seconds'",
    "experiment": "name under which runs are recorded",
    "home": "folder for everything that the jobs write",
    "initial": "table whose rows the output starts with",
    "intake": "table of offered lines",
    "journal": "folder that keeps every insert with its processing time",
    "lake": "folder of the lake's copy of the orders",
    "learning_rate": "weight of each further tree",
    "load_id": "name of the load, under which it can be repeated safely",
    "load_time": "time to use in place of now",
    "log": "folder of logged row changes",
    "max_depth": "depth of each tree",
    "n_estimators": "number of trees",
    "name": "name of the query",
    "online": "online feature table",
    "online_tables": "online table of each view",
    "order_intake": "table of offered orders",
    "orders": "orders table",
    "output": "folder to append to",
    "prefix": "first part of the topic names",
    "product_intake": "table of offered products",
    "products": "catalog table",
    "quarantine": "folder for rejected lines",
    "query": "SQL for the database to evaluate",
    "rejects": "folder for rows that cannot be used",
    "report": "folder to save the report in",
    "requests": "table or folder of requests",
    "run_name": "name of the run",
    "seed": "seed of the split and of the trees",
    "set_aside": "folder for orders that do not count",
    "size": "length of a window in seconds",
    "source": "table to read",
    "sources": "where each captured table or feature view is read",
    "split_by": "columns on which to divide the read",
    "start": "earliest or latest in a topic, or else the first event time to take",
    "state": "folder in which the stream keeps its position",
    "stats": "statistics table",
    "store": "folder of the recorded runs and their models",
    "table": "table to work on",
    "tables": "tables to capture, as schema.table",
    "target": "table to upsert into",
    "test_size": "share of the rows to hold out",
    "topic": "change topic",
    "topics": "folder or kafka://HOST:PORT that holds one topic for each table",
    "tree_counts": "numbers of trees to try",
    "view": f"JSON file of a feature view, or {' or '.join(FEATURE_VIEWS)}",
    "views": "feature views, each a JSON file or the name of a built-in one",
}


def _feature_view(text: str) -> FeatureView:
    return FEATURE_VIEWS.get(text) or FeatureView.declared(
        json.loads(Path(text).read_text())
    )


_READERS = {
    datetime: datetime.fromisoformat,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
    FeatureView: _feature_view,
}


def build_parser(
    program: str = "shelfpulse",
    description: str = __doc__,
    jobs: Sequence[Callable] = COMMANDS,
    option_help: Mapping[str, str] = OPTION_HELP,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs:
        docstring = inspect.getdoc(job).replace("``", "")
        summary = docstring.partition("\n")[0]
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=summary, description=docstring
        )
        subparser.set_defaults(job=job)
        for name, param_type, default in _iter_job_options(job):
            required = default is inspect.Parameter.empty
            default_hint = f" (default: {getattr(default, 'name', default)})"
            subparser.add_argument(
                f"--{_to_kebab_case(name)}",
                required=required,
                nargs="+" if get_origin(param_type) is Sequence else None,
                help=option_help[name]
                + ("" if required or default is None else default_hint),
            )
        subparser.add_argument(
            "--connection", type=Path, help="JSON file with a JDBC url and properties"
        )
        subparser.add_argument(
            "--conf", action="append", default=[], help="Spark setting as KEY=VALUE"
        )
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--save-to", help="keep the result there instead of printing its start"
            )
    return parser


def get_job_arguments(args: argparse.Namespace) -> dict:
    """Return typed keyword arguments for ``args.job``, omitting options that were not provided."""

    def parse_options(options: Iterator[tuple]) -> dict:
        raw_options = (
            (name, param_type, getattr(args, name)) for name, param_type, _ in options
        )
        return {
            key: _parse_option_value(text, param_type, args.connection)
            for key, param_type, text in raw_options
            if text is not None
        }

    job_kwargs = {}
    for name, param_type, default in _iter_parameters(args.job):
        if _is_option_group(param_type):
            job_kwargs[name] = dataclasses.replace(
                default, **parse_options(_iter_parameters(param_type))
            )
        elif param_type is Connection:
            job_kwargs[name] = _load_connection(args.connection)
        else:
            job_kwargs |= parse_options([(name, param_type, default)])
    return job_kwargs


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run a command, then await its streaming query or save or print its DataFrame."""
    parser = parser or build_parser()
    args = parser.parse_args(argv)
    try:
        job_kwargs = get_job_arguments(args)
    except (ValueError, OSError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfpulse").setLevel(logging.INFO)

    spark_conf = dict(setting.partition("=")[::2] for setting in args.conf)
    spark = build_session(f"shelfpulse {args.job.__name__}", spark_conf)
    try:
        result = args.job(spark, **job_kwargs)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        raise SystemExit(f"shelfpulse: {error}") from error
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and args.save_to:
        materialize_parquet(result, args.save_to)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _iter_parameters(function: Callable) -> Iterator[tuple]:
    for name, parameter in inspect.signature(function).parameters.items():
        if name != "spark":
            yield name, parameter.annotation, parameter.default


def _is_option_group(param_type: type) -> bool:
    """Return whether the type is a config dataclass whose fields become separate CLI options."""
    return dataclasses.is_dataclass(param_type) and param_type not in (
        *_READERS,
        Connection,
        DatabaseTable,
    )


def _iter_job_options(job: Callable) -> Iterator[tuple]:
    for name, param_type, default in _iter_parameters(job):
        if _is_option_group(param_type):
            yield from _iter_parameters(param_type)
        elif param_type is not Connection:
            yield name, param_type, default


def _parse_option_value(
    text: str | list[str], param_type: type, connection: Path | None
):
    if get_origin(param_type) is Sequence:
        return [
            _parse_option_value(item, get_args(param_type)[0], connection)
            for item in text
        ]
    allowed_types = (
        get_args(param_type) if isinstance(param_type, UnionType) else [param_type]
    )
    if DatabaseTable in allowed_types and text.startswith("db:"):
        return _parse_database_table(text, connection)
    return _READERS.get(allowed_types[0], allowed_types[0])(text)


def _parse_database_table(text: str, connection: Path | None) -> DatabaseTable:
    name, _, keys = text.removeprefix("db:").partition(":")
    if not name or not keys:
        raise ValueError(f"{text} must have the form db:TABLE:KEY")
    return DatabaseTable(_load_connection(connection), name, keys.split(","))


def _load_connection(path: Path | None) -> Connection:
    if path is None:
        raise ValueError("Using a database needs --connection")
    return Connection(**json.loads(path.read_text()))
