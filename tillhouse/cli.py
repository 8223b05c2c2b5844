"""Command-line interface. Each job is a subcommand with options derived from its keyword-only parameters."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from types import NoneType, UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tillhouse import backfill, commands, details
from tillhouse.analytics import lifetime
from tillhouse.operators import dimensions
from tillhouse.session import build_session
from tillhouse.sources.databases import Database
from tillhouse.sources.folders import Location
from tillhouse.sources.resends import DeduplicatingBroker
from tillhouse.sources.topics import FolderBroker, KafkaBroker
from tillhouse.streaming import (
    changes,
    eager_join,
    layers,
    orders,
    sql_jobs,
    summaries,
    tickers,
    traffic,
)
from tillhouse.streaming.runner import Mode, Runner

STREAMING_JOBS = (
    layers.run_traffic_layers,
    layers.run_trade_layers,
    layers.run_search_layers,
    layers.run_province_layers,
    traffic.archive_raw_log,
    traffic.clean_log,
    traffic.drop_resent_views,
    traffic.find_unique_visits,
    traffic.find_bounces,
    traffic.query_page_table,
    changes.ingest_changes,
    changes.route_changes,
    changes.keep_dimensions,
    changes.publish_changelog,
    changes.mirror_tables,
    changes.price_order_lines,
    orders.widen_orders,
    orders.widen_payments,
    orders.alert_unpaid_orders,
    orders.pair_orders,
    eager_join.pair_orders_eagerly,
    eager_join.pair_arrivals_eagerly,
    summaries.summarize_visitors,
    summaries.summarize_products,
    summaries.summarize_provinces,
    summaries.summarize_keywords,
    sql_jobs.query_topics,
    sql_jobs.summarize_app_health,
    sql_jobs.summarize_keywords_in_sql,
    sql_jobs.summarize_provinces_in_sql,
    tickers.count_views,
    tickers.count_csv_rows,
    tickers.rank_hot_skus,
    tickers.tick_sales,
    tickers.estimate_brand_orders,
)

BATCH_JOBS = (
    dimensions.load_dimensions,
    details.rebuild_details,
    backfill.backfill,
    backfill.control_totals,
    lifetime.merge_sku_totals,
    commands.report,
    commands.query,
    commands.export_summary,
    commands.scan_database,
    commands.quarantine_log,
    commands.merge_dimension,
    commands.list_obsolete,
)

_DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``500ms``, ``11s``, ``15m``, ``6h`` or ``1d``."""
    match = re.fullmatch(rf"(\d+)({'|'.join(_DURATION_UNITS)})", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def name_and_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


class _StoreMapping(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        setattr(namespace, self.dest, dict(values))


def _argument_kwargs(annotation) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _argument_kwargs(
            next(type_arg for type_arg in type_args if type_arg is not NoneType)
        )
    if origin is Literal:
        return {"choices": type_args}
    if origin is Sequence:
        return {"nargs": "+", **_argument_kwargs(type_args[0])}
    if origin is Mapping:
        return {
            "nargs": "+",
            "type": name_and_value,
            "action": _StoreMapping,
            "metavar": "NAME=VALUE",
        }
    if annotation is bool:
        return {"action": "store_true"}
    return {
        "type": {date: date.fromisoformat, timedelta: duration}.get(
            annotation, annotation
        )
    }


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _streaming_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    transport = parser.add_mutually_exclusive_group(required=True)
    transport.add_argument(
        "--topics", metavar="FOLDER", help="keep topics in this shared folder"
    )
    transport.add_argument(
        "--kafka", metavar="SERVERS", help="keep topics in this Kafka cluster"
    )
    parser.add_argument(
        "--kafka-options", default={}, **_argument_kwargs(Mapping[str, str])
    )
    parser.add_argument(
        "--checkpoints",
        metavar="FOLDER",
        required=True,
        help="where jobs keep their progress",
    )
    parser.add_argument("--mode", type=Mode, choices=list(Mode), default=Mode.LIVE)
    parser.add_argument(
        "--min-disorder",
        type=duration,
        default=Runner.min_disorder,
        help="for every job of the run",
    )
    parser.add_argument(
        "--keep-late",
        action="store_true",
        help="drop no row as late; windows close on a drain",
    )
    parser.add_argument("--trigger-every", type=duration, default=Runner.trigger_every)
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="most files or Kafka records per input and micro-batch",
    )
    parser.add_argument(
        "--idle-after",
        type=duration,
        help="assume that no input lags the wall clock by more",
    )
    parser.add_argument(
        "--max-clock-lead", type=duration, default=Runner.max_clock_lead
    )
    parser.add_argument(
        "--serving-url",
        metavar="JDBC_URL",
        help="also export closed windows to this database",
    )
    parser.add_argument(
        "--serving-properties", default={}, **_argument_kwargs(Mapping[str, str])
    )
    return parser


def _result_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--save-to",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    parser.add_argument(
        "--show", type=int, default=50, help="how many rows to print otherwise"
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A real-time warehouse for online shops."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*STREAMING_JOBS, *BATCH_JOBS):
        parent_parsers = [_streaming_options()] if job in STREAMING_JOBS else []
        if inspect.signature(job).return_annotation is DataFrame:
            parent_parsers.append(_result_options())
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            parents=parent_parsers,
        )
        job_parser.set_defaults(job=job)
        job_group = job_parser.add_argument_group(
            "inputs, outputs and settings of this job"
        )
        for option in _get_job_options(job):
            default_kwargs = {"default": option.default, "help": "default: %(default)s"}
            option_kwargs = (
                {"required": True} if option.default is option.empty else default_kwargs
            )
            job_group.add_argument(
                "--" + option.name.replace("_", "-"),
                **option_kwargs,
                **_argument_kwargs(option.annotation),
            )
    return parser


def _build_runner(spark: SparkSession, args: argparse.Namespace) -> Runner:
    if args.kafka:
        broker = DeduplicatingBroker(KafkaBroker(spark, args.kafka, args.kafka_options))
    else:
        broker = FolderBroker(Location(spark, args.topics))
    return Runner(
        broker,
        Location(spark, args.checkpoints),
        mode=args.mode,
        min_disorder=args.min_disorder,
        keep_late=args.keep_late,
        trigger_every=args.trigger_every,
        batch_limit=args.batch_limit,
        idle_after=args.idle_after,
        max_clock_lead=args.max_clock_lead,
        serving=(
            Database(args.serving_url, args.serving_properties)
            if args.serving_url
            else None
        ),
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session(
        f"tillhouse {args.job.__name__}"
    )

    if args.job in STREAMING_JOBS:
        runner = _build_runner(spark, args)
        args.job(runner, **options)
        runner.wait()
    elif (result := args.job(spark, **options)) is not None:
        if args.save_to:
            result.write.parquet(args.save_to)
        else:
            result.orderBy(*result.columns[:2]).show(args.show, truncate=False)
