"""Batch backfill of the summary tables from historical data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tillhouse.functions.numbers import money_total
from tillhouse.functions.times import day_start, to_millis
from tillhouse.operators import measures, orders, summaries
from tillhouse.operators.dimensions import DimensionSource, dimensions_at, with_province
from tillhouse.operators.relational import union_all
from tillhouse.operators.visitors import BOUNCE_TIMEOUT, filter_timestamped_views
from tillhouse.operators.words import extract_search_phrases
from tillhouse.schemas import LEXICON
from tillhouse.session import run_in_parallel
from tillhouse.sources.folders import Location
from tillhouse.sources.inputs import validate_input_schemas, get_input_path, read_input
from tillhouse.sources.tables import Table

_FACT_TABLES = ("order_info", "order_detail", "payment_info", "sku_actions")


@dataclass(frozen=True)
class BackfillInputs:
    """Input tables filtered to the rows needed to backfill ``first_day`` through ``last_day``.

    The filters are simple comparisons on stored columns to allow Parquet predicate pushdown. Dimensions and
    the lexicon are read from ``data_dir`` unless their paths are overridden.
    """

    spark: SparkSession
    data_dir: str
    first_day: date | None = None
    last_day: date | None = None
    dimensions_path: str | None = None
    lexicon_path: str | None = None

    def views(self) -> DataFrame:
        """Read page views in the date range, plus the lookahead needed for bounce detection."""
        views = read_input(self.spark, self.data_dir, "page_log")
        if self.first_day:
            views = views.filter(col("ts") >= day_start(self.first_day))
        if self.last_day:
            views = views.filter(
                col("ts")
                < day_start(self.last_day + timedelta(days=1))
                + to_millis(BOUNCE_TIMEOUT)
            )
        return views

    def facts(self, table_name: str) -> DataFrame:
        """Read facts in the date range, plus a margin on each side for interval joins."""
        facts = read_input(self.spark, self.data_dir, table_name)
        join_margin = orders.PAYMENT_WINDOW + orders.LINE_JOIN_TOLERANCE
        if self.first_day:
            facts = facts.filter(
                col("create_time")
                >= str(datetime.combine(self.first_day, time.min) - join_margin)
            )
        if self.last_day:
            facts = facts.filter(
                col("create_time")
                <= str(datetime.combine(self.last_day, time.max) + join_margin)
            )
        return facts

    def lines(self) -> DataFrame:
        """Return order lines joined with their order headers."""
        return orders.join_batch_lines(
            self.facts("order_info"), self.facts("order_detail")
        )

    def product_measures(self) -> DataFrame:
        return union_all(
            measures.build_page_measures(self.views()),
            measures.build_batch_trade_measures(*map(self.facts, _FACT_TABLES)),
        )

    def dimensions(self) -> DimensionSource:
        return dimensions_at(
            Location(self.spark, self.dimensions_path or self.data_dir)
        )

    def lexicon(self) -> DataFrame:
        return self.spark.read.schema(LEXICON).parquet(
            self.lexicon_path or get_input_path(self.data_dir, "lexicon")
        )


def visitor_stats(history: BackfillInputs) -> DataFrame:
    return summaries.visitor_stats(
        summaries.aggregate_visitor_windows(
            measures.build_batch_visitor_measures(history.views())
        )
    )


def product_stats(history: BackfillInputs) -> DataFrame:
    return summaries.product_stats(
        summaries.aggregate_product_windows(history.product_measures()),
        history.dimensions(),
    )


def sku_order_stats(history: BackfillInputs) -> DataFrame:
    """Build the product summary from orders only, without product names. Sales metrics need no other measures."""
    return summaries.finalize_product_windows(
        summaries.aggregate_product_windows(
            measures.build_order_measures(history.lines())
        )
    )


def ordered_product_stats(history: BackfillInputs) -> DataFrame:
    """Return :func:`sku_order_stats` enriched with product names."""
    return summaries.enrich_product_stats(
        sku_order_stats(history), history.dimensions()
    )


def province_stats(history: BackfillInputs) -> DataFrame:
    return summaries.province_stats(
        summaries.aggregate_province_windows(
            with_province(history.lines(), history.dimensions())
        )
    )


def keyword_stats(history: BackfillInputs) -> DataFrame:
    searches = extract_search_phrases(filter_timestamped_views(history.views()))
    return summaries.keyword_stats(
        summaries.aggregate_keyword_windows(searches), history.lexicon()
    )


@dataclass(frozen=True)
class SummarySpec:
    """A summary table's build function, input tables and primary event count column."""

    build: Callable[[BackfillInputs], DataFrame]
    inputs: Sequence[str]
    event_count: str


SUMMARIES = {
    "visitor_stats": SummarySpec(visitor_stats, ["page_log"], "pv_ct"),
    "product_stats": SummarySpec(
        product_stats,
        ["page_log", *_FACT_TABLES, "dim_sku_info", "dim_base"],
        "click_ct",
    ),
    "province_stats": SummarySpec(
        province_stats, ["order_info", "order_detail", "dim_base"], "order_count"
    ),
    "keyword_stats": SummarySpec(keyword_stats, ["page_log", "lexicon"], "ct"),
}


def backfill(
    spark: SparkSession,
    *,
    data_dir: str,
    warehouse: str,
    first_day: date | None = None,
    last_day: date | None = None,
    tables: Sequence[str] = tuple(SUMMARIES),
    dimensions: str | None = None,
    lexicon: str | None = None,
) -> None:
    """Rebuild the summary tables for a date range (all dates by default) without dropping late data.

    Each table's partitions in the range are replaced atomically and the rest are preserved, so a run is safe to
    interrupt and retry. ``dimensions`` (e.g. the live store) and ``lexicon`` override the inputs in ``data_dir``.
    """
    input_tables = {name for table in tables for name in SUMMARIES[table].inputs}
    path_overrides = {
        "dim_sku_info": dimensions,
        "dim_base": dimensions,
        "lexicon": lexicon,
    }
    validate_input_schemas(
        spark,
        data_dir,
        *sorted(name for name in input_tables if not path_overrides.get(name)),
    )
    history = BackfillInputs(spark, data_dir, first_day, last_day, dimensions, lexicon)
    start_date = first_day or date.min
    end_date = last_day or date.max

    def rebuild_table(table_name: str) -> None:
        summary_df = SUMMARIES[table_name].build(history)
        if first_day or last_day:
            summary_df = summary_df.filter(
                col("dt").between(str(start_date), str(end_date))
            )
        table = summaries.summary_table(
            Location(spark, warehouse) / table_name, summary_df.schema
        )
        table.replace(
            summary_df,
            clear=[day for day in table.days() if start_date <= day <= end_date],
        )

    run_in_parallel(spark, rebuild_table, tables)


def control_totals(
    spark: SparkSession, *, warehouse: str, tables: Sequence[str] = tuple(SUMMARIES)
) -> DataFrame:
    """Compute daily row, window and event counts and total amounts for each summary table."""

    def compute_daily_totals(table_name: str) -> DataFrame:
        summary_df = Table(Location(spark, warehouse) / table_name).read()
        amount_totals = [
            money_total(
                amount_col if amount_col in summary_df.columns else lit(0)
            ).alias(amount_col)
            for amount_col in ("order_amount", "payment_amount")
        ]
        return summary_df.groupBy(lit(table_name).alias("summary_table"), "dt").agg(
            count("*").alias("row_ct"),
            count_distinct("stt").alias("window_ct"),
            F.sum(SUMMARIES[table_name].event_count).alias("event_ct"),
            *amount_totals,
        )

    return union_all(*map(compute_daily_totals, tables))
