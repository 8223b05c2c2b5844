"""Tests for dimension store upserts against a reference that applies changes sequentially."""

import random

import pytest

from tests.comparing import assert_same_rows
from tests.rows import cdc_record, make_input_df, rule
from tillhouse.operators.changes import normalize_changes
from tillhouse.operators.dimension_store import TableDefinition, DimensionStore
from tillhouse.operators.dimensions import SKUS, USERS, stored_dimensions


@pytest.mark.parametrize("apply_deletes", [False, True])
def test_upsert_handles_duplicate_and_out_of_order_changes(
    spark, folder, apply_deletes
):
    rng = random.Random(2)
    changes, expected = [], {}
    for seq in range(200):
        key = str(rng.randrange(25))
        if rng.random() < 0.25:
            changes.append(cdc_record(seq, "t", "d", before={"id": key}))
            if apply_deletes:
                expected.pop(key, None)
        else:
            after_image = {
                name: rng.choice([None, None, "", f"it's {seq}"]) for name in "ab"
            }
            changes.append(cdc_record(seq, "t", "u", {"id": key, **after_image}))
            expected.setdefault(key, {}).update(
                {
                    name: value
                    for name, value in after_image.items()
                    if value is not None
                }
            )

    table = DimensionStore(folder).create(TableDefinition("t", ["id", "a", "b"]))
    rng.shuffle(changes)
    for batch in (changes[:80], changes[60:150], changes[150:] + changes[:20]):
        table.upsert(
            normalize_changes(make_input_df(spark, "db_changes", batch)),
            apply_deletes=apply_deletes,
        )
    assert_same_rows(
        table.read(),
        [(key, row.get("a"), row.get("b")) for key, row in expected.items()],
    )


def test_updated_rules_create_new_tables_without_altering_existing_ones(spark, folder):
    store = DimensionStore(folder)
    store.create_from_rules(
        make_input_df(
            spark, "route_rules", [rule(5, "t", "insert", "hbase", "one", "id,a")]
        )
    )
    store.table("one").upsert(
        normalize_changes(
            make_input_df(
                spark,
                "db_changes",
                [cdc_record(6, "t", "c", {"id": 1, "a": 2, "b": 3})],
            )
        )
    )

    updated_rules = [
        rule(1, "t", "insert", "hbase", "one", "id,a,b"),
        rule(7, "u", "insert", "hbase", "two", "id"),
    ]
    store.create_from_rules(make_input_df(spark, "route_rules", updated_rules))
    assert {name: table.read().collect() for name, table in store.tables().items()} == {
        "one": [("1", "2")],
        "two": [],
    }


def test_lookups_treat_missing_columns_as_null_and_missing_tables_as_empty(
    spark, folder
):
    store = DimensionStore(folder)
    store.load(USERS, spark.sql("SELECT '1' AS id, 'F' AS gender"))
    assert stored_dimensions(store)(USERS).collect() == [("1", None, None, None, "F")]
    assert stored_dimensions(store)(SKUS).collect() == []
