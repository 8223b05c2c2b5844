"""The warehouse's traffic and trade pipelines, in which each job reads the stored topics of its upstream job.

In live mode, the jobs run concurrently. Otherwise, each consumes all its input before the next starts. Summary
tables are stored by name in the ``warehouse`` directory.
"""

from datetime import date
from functools import partial

from tillhouse.operators.dimensions import load_dimensions
from tillhouse.streaming import changes, names, orders, sql_jobs, summaries, traffic
from tillhouse.streaming.runner import Runner


def run_traffic_layers(
    runner: Runner,
    *,
    warehouse: str,
    lines: str = names.RAW_LOG,
    lexicon: str | None = None,
) -> None:
    """Run log cleaning, unique visits, bounces and the visitor summary, plus the keyword summary if given a lexicon."""
    warehouse_dir = runner.location(warehouse)
    traffic.clean_log(runner, lines=lines)
    runner.side_by_side(traffic.find_unique_visits, traffic.find_bounces)
    summaries.summarize_visitors(runner, table=(warehouse_dir / "visitor_stats").path)
    if lexicon:
        summaries.summarize_keywords(
            runner, table=(warehouse_dir / "keyword_stats").path, lexicon=lexicon
        )


def run_search_layers(
    runner: Runner, *, warehouse: str, lexicon: str, lines: str = names.RAW_LOG
) -> None:
    """Run log cleaning and the keyword summary, which tokenizes text and counts keywords in streaming SQL."""
    traffic.clean_log(runner, lines=lines)
    table_path = (runner.location(warehouse) / "keyword_stats").path
    sql_jobs.summarize_keywords_in_sql(runner, table=table_path, lexicon=lexicon)


def run_province_layers(
    runner: Runner,
    *,
    warehouse: str,
    captured: str,
    rules: str,
    start_from: str | None = None,
    age_on: date | None = None,
) -> None:
    """Run CDC ingestion, routing, dimension updates, order enrichment and the streaming SQL province summary."""
    warehouse_dir = runner.location(warehouse)
    _run_wide_order_pipeline(
        runner, (warehouse_dir / "dimensions").path, captured, rules, start_from, age_on
    )
    sql_jobs.summarize_provinces_in_sql(
        runner, table=(warehouse_dir / "province_stats").path
    )


def run_trade_layers(
    runner: Runner,
    *,
    warehouse: str,
    captured: str,
    rules: str,
    start_from: str | None = None,
    views: str | None = None,
    age_on: date | None = None,
    with_provinces: bool = False,
) -> None:
    """Run CDC ingestion, routing, dimension updates, order and payment enrichment, and the product summary.

    ``start_from`` is a directory of input tables used to bootstrap the dimension store. ``views`` adds impressions
    and clicks from the traffic pipeline, and ``with_provinces`` enables the province summary.
    """
    warehouse_dir = runner.location(warehouse)
    dimensions_path = (warehouse_dir / "dimensions").path
    _run_wide_order_pipeline(
        runner, dimensions_path, captured, rules, start_from, age_on
    )
    orders.widen_payments(runner)
    summaries.summarize_products(
        runner,
        table=(warehouse_dir / "product_stats").path,
        dimensions=dimensions_path,
        views=views,
    )
    if with_provinces:
        summaries.summarize_provinces(
            runner, table=(warehouse_dir / "province_stats").path
        )


def _run_wide_order_pipeline(
    runner: Runner,
    dimensions_path: str,
    captured: str,
    rules: str,
    start_from: str | None,
    age_on: date | None,
) -> None:
    initial_steps = [partial(changes.ingest_changes, captured=captured)]
    if start_from:
        initial_steps.append(
            lambda _: load_dimensions(
                runner.spark, data_dir=start_from, store=dimensions_path
            )
        )
    runner.side_by_side(*initial_steps)
    changes.route_changes(runner, rules=rules)
    changes.keep_dimensions(runner, rules=rules, store=dimensions_path)
    orders.widen_orders(runner, dimensions=dimensions_path, age_on=age_on)
