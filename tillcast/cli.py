"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillcast.jobs import (
    anomalies,
    cycle,
    daily,
    exports,
    forecasts,
    history,
    replication,
    reports,
    training,
)
from tillcast.plans import catalog
from tillcast.session import build_session
from tillcast.streaming import ingest, series, totals

JOBS = (
    history.load_history,
    history.read_store_days,
    exports.publish_transactions,
    ingest.ingest_transactions,
    daily.refresh_daily,
    daily.merge_features,
    daily.restate_daily_sales,
    daily.backfill_daily_runs,
    daily.compact_daily_table,
    daily.fold_changes,
    daily.evolve_daily_table,
    anomalies.detect_anomalies,
    training.fit_scalers,
    training.train_sequence_model,
    training.train_demand_model,
    training.retrain_saved_model,
    forecasts.forecast_demand,
    forecasts.forecast_stores,
    forecasts.forecast_all_pairs,
    forecasts.predict_requests,
    forecasts.save_predictions,
    exports.export_sales_trend,
    exports.export_anomaly_report,
    exports.export_reorder_plan,
    exports.export_store_reorder_plan,
    reports.publish_reports,
    reports.refresh_to_reports,
    replication.replicate_database,
    replication.replicate_top_anomalies,
    cycle.full_refresh_cycle,
    ingest.stream_rejected_messages,
    totals.stream_daily_sales,
    totals.stream_late_sales,
    totals.stream_daily_table,
    totals.stream_zscore_alerts,
    totals.stream_top_stores,
    series.stream_reorder_status,
    series.stream_next_day_demand,
    series.stream_ingest_to_reorder,
    catalog.run_query,
)


def _get_parameters(target: Callable) -> Iterator[tuple[inspect.Parameter, Any]]:
    """Yield each parameter of a job or config class with its type, excluding `spark`."""
    hints = get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        if name != "spark":
            yield parameter, (
                get_args(hints[name])[0]
                if isinstance(hints[name], UnionType)
                else hints[name]
            )


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter, param_type in _get_parameters(target):
        flag = "--" + parameter.name.replace("_", "-")
        converter = date.fromisoformat if param_type is date else param_type
        if dataclasses.is_dataclass(param_type):
            _add_options(
                parser.add_argument_group(parameter.name, inspect.getdoc(param_type)),
                param_type,
            )
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif get_origin(param_type) is Sequence:
            parser.add_argument(flag, nargs="+", required=True)
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=converter, required=True)
        else:
            parser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def _build_arguments(target: Callable, options: argparse.Namespace) -> dict[str, Any]:
    def resolve_value(name: str, param_type: Any) -> Any:
        return (
            param_type(**_build_arguments(param_type, options))
            if dataclasses.is_dataclass(param_type)
            else getattr(options, name)
        )

    return {
        parameter.name: resolve_value(parameter.name, param_type)
        for parameter, param_type in _get_parameters(target)
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Sales, forecast and anomaly jobs on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or this machine",
    )
    parser.add_argument(
        "--show",
        type=int,
        metavar="ROWS",
        help="print the first rows of a batch job's result",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            epilog=catalog.describe_queries() if job is catalog.run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _await_streams(streams: list[StreamingQuery]) -> None:
    """Block until all streaming queries terminate or one fails."""
    while streams:
        streams = [stream for stream in streams if not stream.awaitTermination(1)]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and wait for any streaming queries to terminate."""
    options = build_parser().parse_args(argv)
    job_kwargs = _build_arguments(options.job, options)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    result = options.job(build_session(options.master), **job_kwargs)
    if isinstance(result, StreamingQuery | list):
        _await_streams(result if isinstance(result, list) else [result])
    elif isinstance(result, DataFrame) and options.show:
        result.show(options.show, truncate=False)
