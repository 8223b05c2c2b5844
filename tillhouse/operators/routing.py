"""Rule-based routing of CDC records to fact topics and dimension tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    lead,
    lit,
    map_filter,
    min_by,
    nullif,
    split,
    struct,
    when,
)

from tillhouse.operators.changes import change_data, is_allowed_topic, parse_cdc_records
from tillhouse.operators.relational import all_not_null

# Supported values of a rule's sink_type.
FACT_SINK = "kafka"
DIMENSION_SINK = "hbase"

DEFAULT_KEY = "id"


def build_rule_versions(rule_changelog: DataFrame) -> DataFrame:
    """Return one row per rule version, valid over ``(from_seq, to_seq]``. Rule deletes are ignored."""
    rule_window = Window.partitionBy("source_table", "operate_type").orderBy("seq")
    return _drop_deletes(rule_changelog).select(
        "source_table",
        "operate_type",
        col("seq").alias("from_seq"),
        lead("seq").over(rule_window).alias("to_seq"),
        "sink_type",
        "sink_table",
        coalesce(split("sink_columns", ","), array()).alias("sink_columns"),
    )


def _drop_deletes(rule_changelog: DataFrame) -> DataFrame:
    return rule_changelog.filter(~col("rule_op").eqNullSafe("delete"))


def with_rule(
    changes: DataFrame, rule_changelog: DataFrame, by_current_rules: bool = False
) -> DataFrame:
    """Left-join each change to its rule version from :func:`build_rule_versions`.

    This is a point-in-time join on ``seq``, so the result does not depend on processing time. Snapshot rows
    have no ``seq`` and use the current version, as do all changes when ``by_current_rules`` is set.
    """
    seq = col("seq")
    is_current = col("to_seq").isNull()
    is_valid_at_seq = (col("from_seq") < seq) & (is_current | (seq <= col("to_seq")))
    is_effective = (
        is_current
        if by_current_rules
        else when(seq.isNull(), is_current).otherwise(is_valid_at_seq)
    )
    keys_match = (col("table_name") == col("source_table")) & (
        col("change_type") == col("operate_type")
    )
    return changes.join(
        build_rule_versions(rule_changelog), keys_match & is_effective, "left"
    )


def route(
    changes: DataFrame, rule_changelog: DataFrame, by_current_rules: bool = False
) -> DataFrame:
    """Add ``sink_type``, ``sink_table`` and ``data`` to each change, with a ``reason`` if it cannot be routed.

    ``data`` contains only the fields whose names exactly match one of the rule's ``sink_columns``.
    """
    has_sink = coalesce(col("sink_type").isin(FACT_SINK, DIMENSION_SINK), lit(False))
    return with_rule(changes, rule_changelog, by_current_rules).select(
        *changes.columns,
        "sink_type",
        "sink_table",
        _filter_sink_fields(change_data()).alias("data"),
        when(col("from_seq").isNull(), "no_rule")
        .when(~has_sink, "other_sink")
        .alias("reason"),
    )


def _filter_sink_fields(fields: Column) -> Column:
    return map_filter(fields, lambda name, _: array_contains("sink_columns", name))


def get_unrouted_records(captured: DataFrame, rule_changelog: DataFrame) -> DataFrame:
    """Return the distinct CDC records not routed to any sink, each with the first applicable reason."""
    records = route(parse_cdc_records(captured, "topic", "payload"), rule_changelog)
    reason = (
        when(~is_allowed_topic(), "other_source")
        .when(col("change_type").isNull(), "bad_payload")
        .otherwise(col("reason"))
    )
    return (
        records.select("seq", "topic", "payload", reason.alias("reason"))
        .filter(all_not_null("reason"))
        .distinct()
    )


def get_dimension_definitions(rule_changelog: DataFrame) -> DataFrame:
    """Return each dimension table's ``name``, ``columns``, ``key`` and ``options`` from its earliest rule."""
    rules = _drop_deletes(rule_changelog).filter(col("sink_type") == DIMENSION_SINK)
    definition = struct(
        array_remove(array_distinct(split("sink_columns", ",")), "").alias("columns"),
        coalesce(nullif("sink_pk", lit("")), lit(DEFAULT_KEY)).alias("key"),
        coalesce("sink_extend", lit("")).alias("options"),
    )
    return (
        rules.filter(all_not_null("sink_table", "sink_columns"))
        .groupBy(col("sink_table").alias("name"))
        .agg(min_by(definition, "seq").alias("first"))
        .select("name", "first.*")
    )
