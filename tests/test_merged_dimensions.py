"""Test stored dimensions whose updates a replay merges once per version. All test data is synthetic."""

from tests.rows import cdc_record, make_input_df
from tillhouse.operators.changes import normalize_changes
from tillhouse.operators.dimension_store import DimensionStore, DimensionTable
from tillhouse.operators.dimensions import USERS, dimensions_at
from tillhouse.streaming import names


def set_gender(spark, users: DimensionTable, seq: int, gender: str) -> None:
    users.upsert(
        normalize_changes(
            make_input_df(
                spark,
                "db_changes",
                [cdc_record(seq, "user_info", "u", {"id": 1, "gender": gender})],
            )
        )
    )


def test_merged_dimension_reflects_later_upserts(spark, folder):
    users = DimensionStore(folder).load(
        USERS, make_input_df(spark, "dim_user_info", [{"id": "1"}, {"id": "2"}])
    )
    read_dimension = dimensions_at(folder, keep_merged=True)
    ids_df = spark.sql("SELECT '1' AS id")
    for seq, gender in enumerate("FM"):
        set_gender(spark, users, seq, gender)
        assert read_dimension(USERS, ids_df).select("id", "gender").collect() == [
            ("1", gender)
        ]
