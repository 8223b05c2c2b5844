"""Rebuild the detail tables used by backfills from the raw log and the CDC feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from tillhouse.functions.documents import cast_fields
from tillhouse.operators import logs
from tillhouse.operators.changes import get_distinct_changes
from tillhouse.operators.routing import FACT_SINK, route
from tillhouse.schemas import APP_LOG, DB_CHANGES, INPUT_TABLES, ROUTE_RULES
from tillhouse.session import run_in_parallel
from tillhouse.sources.folders import materialize
from tillhouse.sources.inputs import get_input_path
from tillhouse.streaming import names

_ACTION_TOPICS = {
    names.FAVORITES: "favor",
    names.CART_ADDS: "cart",
    names.REFUNDS: "refund",
    names.COMMENTS: "comment",
}


def fact_tables(captured: DataFrame, rule_changes: DataFrame) -> dict[str, DataFrame]:
    """Build the four fact tables from exactly the CDC records that would be routed to the fact topics."""
    routed_df = route(get_distinct_changes(captured), rule_changes).filter(
        col("sink_type") == FACT_SINK
    )
    facts = materialize(routed_df.select("seq", "sink_table", "data"))

    def build_fact_table(table_name: str, *topics: str) -> DataFrame:
        schema = INPUT_TABLES[table_name]
        columns = dict(zip(schema.names, cast_fields(col("data"), schema)))
        kind = coalesce(
            *[
                when(col("sink_table") == topic, kind)
                for topic, kind in _ACTION_TOPICS.items()
            ]
        )
        columns |= {"seq": col("seq"), "kind": kind.alias("kind")}
        return facts.filter(col("sink_table").isin(*topics)).select(
            *[columns[name] for name in schema.names]
        )

    return {
        "order_info": build_fact_table("order_info", names.ORDER_INFO),
        "order_detail": build_fact_table("order_detail", names.ORDER_DETAIL),
        "payment_info": build_fact_table("payment_info", names.PAYMENT_INFO),
        "sku_actions": build_fact_table("sku_actions", *_ACTION_TOPICS),
    }


def rebuild_details(
    spark: SparkSession, *, lines: str, captured: str, rules: str, data_dir: str
) -> None:
    """Write the page views and the four fact tables to a new directory, using the same logic as the streaming jobs.

    ``lines`` is the path to the collector's table or the raw log archive. Existing tables are never overwritten.
    """
    reader_with_schema = spark.read.schema
    tables = fact_tables(
        reader_with_schema(DB_CHANGES).parquet(captured),
        reader_with_schema(ROUTE_RULES).parquet(rules),
    )
    tables["page_log"] = logs.extract_page_views(
        logs.log_records(reader_with_schema(APP_LOG).parquet(lines))
    )
    run_in_parallel(
        spark,
        lambda name: tables[name].write.parquet(get_input_path(data_dir, name)),
        tables,
    )
