"""Queries that run the streaming jobs for the dashboard's real-time metrics."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import sql_parts as sql
from tillhouse.plans.orders import order_inputs
from tillhouse.sources.folders import create_scratch_folder
from tillhouse.sources.inputs import get_input_path, read_input
from tillhouse.sources.tables import Table
from tillhouse.streaming import tickers
from tillhouse.streaming.rehearsal import replay_with_watermark
from tillhouse.streaming.runner import Runner


def late_view_windows_stream(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay the log in batches and count page views per ten-second window, dropping events behind the watermark."""
    folder = create_scratch_folder(spark)
    arrivals_df = read_input(spark, data_dir, "page_log").select("seq", "ts")
    replay_with_watermark(
        arrivals_df,
        num_batches,
        lambda runner, views: tickers.count_views(
            runner, views=views, table=folder.path
        ),
    )
    return Table(folder).read().drop("dt")


def hot_sku_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five SKUs by clicks for each one-hour window, sliding every ten minutes."""
    folder = create_scratch_folder(spark)
    tickers.rank_hot_skus(
        Runner.scratch(spark),
        views=get_input_path(data_dir, "page_log"),
        table=folder.path,
    )
    return Table(folder).read().drop("dt")


_HOURLY_CLICKS_SQL = f"""
    SELECT {sql.floor_to('ts', 600000)} - back * 600000 AS start, clicked AS sku_id, count(*) AS click_ct
    FROM (SELECT *, unnest(range(6)) AS back FROM {sql.VIEWS} WHERE clicked IS NOT NULL) GROUP BY ALL"""

HOT_SKU_SLIDING_STREAM_SQL = f"""
SELECT {sql.format_timestamp('start')} AS stt, {sql.format_timestamp('start + 3600000')} AS edt, rank_no, sku_id, click_ct
FROM {sql.top_n_per_group(_HOURLY_CLICKS_SQL, 'start', 'click_ct DESC, sku_id', 5)}
"""


def running_gmv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GMV per ten-second window, with the running total for the day."""
    folder = create_scratch_folder(spark)
    tickers.tick_sales(
        Runner.scratch(spark), **order_inputs(data_dir), table=folder.path
    )
    return Table(folder).read()


RUNNING_GMV_STREAM_SQL = f"""
SELECT dt, stt, window_amount, (sum(window_amount) OVER (PARTITION BY dt ORDER BY stt))::DECIMAL(26,2) AS running_amount
FROM (SELECT dt, {sql.WINDOW_BOUNDS}, {sql.money_sum('total_amount')} AS window_amount
      FROM {sql.LINES} WHERE sku_id IS NOT NULL GROUP BY ALL)
"""


def approx_brand_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order line counts per brand, with approximate distinct counts of orders and buyers."""
    runner = Runner.scratch(spark)
    folder = create_scratch_folder(spark)
    tickers.estimate_brand_orders(
        runner, **order_inputs(data_dir), dimensions=data_dir, table=folder.path
    )
    return tickers.read_brand_estimates(folder)
