"""Batch commands for stored tables: reports, exports, database scans, maintenance and predefined queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillhouse import plans
from tillhouse.functions.times import utc_offset
from tillhouse.operators import logs, reports
from tillhouse.operators.changes import get_distinct_changes
from tillhouse.operators.dimension_store import DimensionStore
from tillhouse.schemas import APP_LOG, DB_CHANGES
from tillhouse.sources import databases
from tillhouse.sources.folders import Location
from tillhouse.sources.tables import Table

# Maps each report name to its source summary table and report function.
REPORTS = {
    "gmv": ("product_stats", reports.gmv),
    "top-brands": ("product_stats", reports.top_brands),
    "top-categories": ("product_stats", reports.top_categories),
    "top-spus": ("product_stats", reports.top_spus),
    "daily-trade": ("product_stats", reports.daily_trade),
    "province-amounts": ("province_stats", reports.province_amounts),
    "visitors-by-flag": ("visitor_stats", reports.visitors_by_flag),
    "new-vs-old": ("visitor_stats", reports.new_vs_old),
    "hourly-traffic": ("visitor_stats", reports.hourly_traffic),
    "top-keywords": ("keyword_stats", reports.top_keywords),
}


def report(
    spark: SparkSession,
    *,
    name: str,
    warehouse: str,
    day: date | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Run a dashboard report for one day (today by default), reading only that day's partition."""
    table, report_fn = _lookup_by_name("report", name, REPORTS)
    day = day or datetime.now(timezone(utc_offset())).date()
    report_params = inspect.signature(report_fn).parameters
    options = {"always": [day]} if "always" in report_params else {}
    if limit is not None:
        if "limit" not in report_params:
            raise ValueError(f"{name} is no ranking and takes no limit")
        options["limit"] = limit
    return report_fn(Table(Location(spark, warehouse) / table).read([day]), **options)


def export_summary(
    spark: SparkSession,
    *,
    summary: str,
    url: str,
    table: str,
    key: Sequence[str],
    days: Sequence[date] = (),
    exclude: Sequence[str] = ("dt",),
    properties: Mapping[str, str] | None = None,
    text_type: str | None = None,
) -> None:
    """Append a summary table, or selected date partitions, to a database table, skipping existing rows."""
    summary_df = Table(Location(spark, summary)).read(days or None)
    databases.export_new_rows(
        summary_df,
        databases.Database(url, properties or {}, text_type=text_type),
        table,
        key,
        exclude,
    )


def scan_database(
    spark: SparkSession,
    *,
    url: str,
    query: str,
    split_by: str | None = None,
    camel_case: bool = False,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a query result over JDBC, optionally range-partitioned on ``split_by`` for parallel reads."""
    return databases.read_jdbc_query(
        spark, databases.Database(url, properties or {}), query, split_by, camel_case
    )


def quarantine_log(spark: SparkSession, *, lines: str, table: str) -> None:
    """Quarantine invalid raw log lines with their rejection reasons, overwriting their arrival date partitions."""
    records = logs.log_records(spark.read.schema(APP_LOG).parquet(lines))
    Table(Location(spark, table)).replace(logs.get_quarantined_lines(records))


def merge_dimension(
    spark: SparkSession,
    *,
    captured: str,
    source_table: str,
    store: str,
    name: str,
    apply_deletes: bool = False,
) -> None:
    """Upsert one source table's CDC records into a dimension table. The operation is idempotent."""
    table = _lookup_by_name(
        "dimension", name, DimensionStore(Location(spark, store)).tables()
    )
    changes = get_distinct_changes(
        spark.read.schema(DB_CHANGES).parquet(captured), source_table
    )
    table.upsert(changes, apply_deletes=apply_deletes)


def list_obsolete(spark: SparkSession, *, table: str) -> None:
    """Print the paths that a table no longer references, for a retention job to remove."""
    for path in Table(Location(spark, table)).obsolete():
        print(path)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public functions in :mod:`tillhouse.plans` that build a DataFrame from a session and data directory."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = [
        importlib.import_module(module_info.name) for module_info in module_infos
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def query(
    spark: SparkSession,
    *,
    name: str,
    data_dir: str,
    as_of: date | None = None,
    split_day: date | None = None,
) -> DataFrame:
    """Run a predefined query, audit or model on a directory of input tables.

    ``as_of`` is the reference date for age and recency. Models are trained on data before ``split_day``.
    """
    query_fn = _lookup_by_name("query", name, discover_queries())
    date_options = {
        option: day
        for option, day in {"as_of": as_of, "split_day": split_day}.items()
        if day
    }
    if (
        unsupported := date_options.keys()
        - inspect.signature(query_fn).parameters.keys()
    ):
        raise ValueError(f"{name} takes no {' or '.join(sorted(unsupported))}")
    return query_fn(spark, data_dir, **date_options)


def _lookup_by_name(kind: str, name: str, registry: Mapping):
    if name not in registry:
        raise ValueError(
            f"no {kind} named {name}; choose from {', '.join(sorted(registry))}"
        )
    return registry[name]
