"""Test that dimension lookups for replayed orders avoid broadcasting every join key. All test data is synthetic."""

from pyspark.sql.functions import col
from tests.rows import append_input_file, timestamp_string_at
from tillhouse.operators.dimensions import (
    USERS,
    load_input_dimensions,
    prune_by_bloom_filter,
)


def test_bloom_filter_keeps_all_matching_rows_with_few_false_positives(
    spark, folder, tmp_path
):
    append_input_file(
        tmp_path,
        "dim_user_info",
        *[{"id": str(key)} for key in range(10_000)],
        {"id": "0"},
        {"id": None},
    )
    facts_df = spark.range(1_000).select((col("id") % 500).alias("user_id"))
    retained_ids = [
        row.id
        for row in prune_by_bloom_filter(
            load_input_dimensions(folder), facts_df, 1_000
        )(USERS).collect()
    ]
    assert set(retained_ids) >= set(map(str, range(500)))
    assert retained_ids.count("0") == 2
    assert len(retained_ids) < 1_000
