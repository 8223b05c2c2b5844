"""Test the physical plan properties that determine whether a query scales."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.rows import cdc_record, make_input_df, header, line, view
from tillhouse import backfill
from tillhouse.analytics.baskets import generate_pairs_by_key
from tillhouse.analytics.journeys import traffic_cube
from tillhouse.operators import orders
from tillhouse.operators.changes import normalize_changes
from tillhouse.operators.dimension_store import DimensionStore
from tillhouse.operators.dimensions import (
    USERS,
    lookup,
    prune_by_keys,
    stored_dimensions,
)
from tillhouse.operators.relational import join_aggregate, top_n_per_group
from tillhouse.operators.timeline import SLICE_ROWS_SETTING
from tillhouse.session import configured

# Simulate a cluster workload with join inputs too large to broadcast and one heavily skewed key.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(autouse=True)
def at_scale(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    checksum_df = df.agg(F.max(xxhash64(*df.columns)))
    checksum_df.collect()
    return get_physical_plan(checksum_df)


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(150_000, numPartitions=16).select(
        xxhash64("id").alias("id"), key.alias("key")
    )


def test_join_aggregate_uses_skew_join_for_hot_key(skewed):
    assert "skew=true" in get_final_plan(
        join_aggregate(skewed, skewed.groupBy("key").count(), ["key"])
    )


def test_lookup_uses_skew_join_when_dimension_is_too_large_to_broadcast(spark, skewed):
    dimension_df = spark.range(1_000).select(col("id").cast("string"))
    assert "skew=true" in get_final_plan(
        lookup(skewed, "key", dimension_df, name=col("id"))
    )


def test_order_line_join_uses_skew_join_and_deduplicates_headers(spark, skewed):
    headers_df = make_input_df(spark, "order_info", [header(0, 0)] * 5_000)
    template_df = make_input_df(spark, "order_detail", [line(1, 0, 0)])
    literals = {
        field.name: lit(value).cast(field.dataType)
        for field, value in zip(template_df.schema, template_df.first())
    }
    joined_df = orders.join_batch_lines(
        headers_df,
        skewed.withColumns(literals | {"id": col("id"), "order_id": col("key")}),
    )
    assert "skew=true" in get_final_plan(joined_df)
    assert joined_df.agg(count("*"), F.sum("copies")).first() == (
        50_000,
        50_000 * 5_000,
    )


def test_small_batch_prunes_dimension_rows_before_merge(spark, folder):
    store = DimensionStore(folder)
    users = store.load(
        USERS, make_input_df(spark, "dim_user_info", [{"id": "1"}, {"id": "2"}])
    )
    users.upsert(
        normalize_changes(
            make_input_df(
                spark,
                "db_changes",
                [cdc_record(1, "user_info", "u", {"id": 1, "gender": "F"})],
            )
        )
    )
    pruned_df = prune_by_keys(
        stored_dimensions(store), spark.range(1, 2).toDF("user_id")
    )(USERS)
    plan = get_physical_plan(pruned_df)
    assert plan.index("Exchange hashpartitioning(row_key") < plan.index(
        "BroadcastHashJoin"
    )
    assert pruned_df.select("id", "gender").collect() == [("1", "F")]


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    assert ", Partial" in get_physical_plan(
        top_n_per_group(skewed, "key", [desc("id")], 10)
    )


@pytest.mark.parametrize("name", backfill.SUMMARIES)
def test_summaries_run_in_jvm_without_forced_broadcast(spark, odd_dir, name):
    plan = get_physical_plan(
        backfill.SUMMARIES[name].build(backfill.BackfillInputs(spark, odd_dir))
    )
    assert not [
        node
        for node in ("Python", "Cartesian", "Broadcast", "SinglePartition")
        if node in plan
    ]


def test_scans_push_down_date_range_and_prune_columns(spark, odd_dir):
    plan = get_physical_plan(
        backfill.product_stats(
            backfill.BackfillInputs(spark, odd_dir, date(2024, 3, 1), date(2024, 3, 1))
        )
    )
    scans = [
        node for node in plan.splitlines() if "FileScan" in node and "/dim_" not in node
    ]
    assert scans and all(
        "GreaterThanOrEqual(" in scan and "LessThan" in scan for scan in scans
    )
    assert not [
        column
        for column in ("common", "during_time", "sku_name", "subject")
        if column in "".join(scans)
    ]


@pytest.mark.parametrize("name, scan_ct", [("visitor_stats", 3), ("product_stats", 1)])
def test_summaries_are_lazy_and_limit_page_log_scans(spark, odd_dir, name, scan_ct):
    spark.sparkContext.setJobGroup(f"planning {name}", "")
    summary_df = backfill.SUMMARIES[name].build(backfill.BackfillInputs(spark, odd_dir))
    assert (
        spark.sparkContext.statusTracker().getJobIdsForGroup(f"planning {name}") == []
    )
    assert (
        sum(
            "FileScan" in node and "page_log" in node
            for node in get_physical_plan(summary_df).splitlines()
        )
        == scan_ct
    )


def test_pair_generation_for_large_basket_is_distributed_across_partitions(spark):
    basket_df = spark.range(1_000).select(
        lit(1).alias("order_id"), col("id").alias("member")
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_counts_df = (
            generate_pairs_by_key(basket_df, ["order_id"], 100)
            .groupBy(spark_partition_id())
            .count()
        )
        total, max_per_partition = partition_counts_df.agg(
            F.sum("count"), F.max("count")
        ).first()
    assert total == 1_000 * 999 / 2 and max_per_partition < total / 10


@pytest.mark.parametrize("view_ct", [500, 5_000])
def test_traffic_cube_repartitions_to_bound_views_per_task(spark, view_ct):
    views_df = make_input_df(
        spark, "page_log", [view(seq, 0, mid=str(seq)) for seq in range(view_ct)]
    )
    with configured(spark, {SLICE_ROWS_SETTING: "10"}):
        repartition_match = re.search(
            r"mid#\d+, (\d+)\), REPARTITION_BY_NUM",
            get_physical_plan(traffic_cube(views_df)),
        )
    assert repartition_match and view_ct / int(repartition_match[1]) <= 10
