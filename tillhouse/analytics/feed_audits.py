"""CDC feed audits: fields dropped by routing, and gaps in a row's change history."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    isnull,
    lit,
    map_entries,
    map_keys,
    size,
    sort_array,
    when,
)

from tillhouse.operators import routing
from tillhouse.operators.changes import change_data, changed_row_id
from tillhouse.operators.relational import all_not_null, union_all
from tillhouse.operators.timeline import Timeline
from tillhouse.sources.folders import materialize

# Source tables whose primary key column is not named id.
PRIMARY_KEY_OVERRIDES = {"pickup_point": "point_code"}


def audit_routed_fields(changes: DataFrame, rule_edits: DataFrame) -> DataFrame:
    """Report the status of each field listed in a routing rule version or present in the changes it routes.

    A field is 'dropped' if the rule omits it, 'never_filled' if no change contains it, 'not_stored' if the rule's
    dimension table has no such column, and otherwise 'kept'.
    """
    has_sink = col("sink_type").isin(routing.FACT_SINK, routing.DIMENSION_SINK)
    routed = routing.with_rule(changes, rule_edits).filter(has_sink)
    # Append a null field name as a sentinel, so the same aggregation also counts the total changes.
    field_name = explode(
        array_append(map_keys(change_data()), lit(None).cast("string"))
    ).alias("field_name")
    counts = materialize(
        routed.select("from_seq", field_name).groupBy("from_seq", "field_name").count()
    )
    totals = counts.filter(isnull("field_name")).select(
        "from_seq", col("count").alias("change_ct")
    )

    dimensions = routing.get_dimension_definitions(rule_edits).select(
        col("name").alias("sink_table"), "columns"
    )
    rules = (
        routing.build_rule_versions(rule_edits)
        .join(totals, "from_seq")
        .join(dimensions, "sink_table", "left")
    )
    rule_fields = rules.select(
        "from_seq", explode("sink_columns").alias("field_name")
    ).filter("field_name != ''")
    fields = union_all(counts.filter(all_not_null("field_name")), rule_fields).groupBy(
        "from_seq", "field_name"
    )
    fields = fields.agg(coalesce(F.max("count"), lit(0)).alias("carried_ct"))

    def is_missing_from(array_col: str) -> Column:
        return ~array_contains(
            array_remove(array_col, ""), col("field_name")
        ).eqNullSafe(True)

    status = (
        when(is_missing_from("sink_columns"), "dropped")
        .when(col("carried_ct") == 0, "never_filled")
        .when(
            (col("sink_type") == routing.DIMENSION_SINK) & is_missing_from("columns"),
            "not_stored",
        )
        .otherwise("kept")
    )
    rule_cols = (
        col("from_seq").alias("rule_seq"),
        "source_table",
        "operate_type",
        "sink_table",
    )
    return fields.join(rules, "from_seq").select(
        *rule_cols, "field_name", status.alias("status"), "change_ct", "carried_ct"
    )


def find_cdc_gaps(
    changes: DataFrame, primary_keys: Mapping[str, str] = PRIMARY_KEY_OVERRIDES
) -> DataFrame:
    """Find changes that are inconsistent with the previous change to the same row, meaning the row needs a reload.

    The reason is 'no_start' for an update or delete with no previous change, 'missed_insert' for a non-insert
    after a delete, 'missed_delete' for an insert after a non-delete, and 'missed_update' when the before-image
    does not match the previous after-image. For 'missed_update', ``differing`` lists the mismatched fields.
    """

    def get_image_entries(image_col: str) -> Column:
        return coalesce(map_entries(image_col), array()).alias(image_col)

    row_id = changed_row_id()
    for table, key in primary_keys.items():
        row_id = when(col("table_name") == table, changed_row_id(key)).otherwise(row_id)
    images = get_image_entries("before"), get_image_entries("after")
    keyed_changes = changes.select(
        "seq", "table_name", row_id.alias("row_id"), "change_type", *images
    )
    timeline = Timeline.of(
        materialize(keyed_changes.filter(all_not_null("row_id"))),
        ["table_name", "row_id"],
        ["seq"],
    )

    change_type = col("change_type")
    previous_type = col("previous.change_type")
    image_diff = concat(
        array_except("before", "previous.after"),
        array_except("previous.after", "before"),
    )
    reason = (
        when(change_type.isin("update", "delete") & previous_type.isNull(), "no_start")
        .when((change_type != "insert") & (previous_type == "delete"), "missed_insert")
        .when((change_type == "insert") & (previous_type != "delete"), "missed_delete")
        .when(
            change_type.isin("update", "delete") & (size(image_diff) > 0),
            "missed_update",
        )
    )
    differing_fields = when(
        col("reason") == "missed_update", sort_array(array_distinct(image_diff["key"]))
    )
    classified = timeline.with_earlier(
        previous=timeline.latest("change_type", "after")
    ).rows.withColumn("reason", reason)
    gap_cols = {
        "prev_seq": col("previous.seq"),
        "differing": concat_ws(",", differing_fields),
    }
    gaps = classified.filter(all_not_null("reason")).withColumns(gap_cols)
    return gaps.select("seq", "table_name", "row_id", "prev_seq", "reason", "differing")
