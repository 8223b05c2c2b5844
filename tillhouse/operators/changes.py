"""Normalize change data capture (CDC) records from different tools into a common schema.

A *change* has ``seq``, ``timestamp``, ``db_name``, ``table_name``, ``change_type`` and the row images
``before`` and ``after``. Each image is a string map of the row's non-null fields, or null if absent.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    create_map,
    current_timestamp,
    get_json_object,
    inline,
    lit,
    split_part,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions.documents import (
    cast_fields,
    with_json_object,
    drop_null_entries,
)
from tillhouse.schemas import DB_CHANGES, TEXT_MAP, build_schema

SHOP_DATABASES = ("shop",)
RELOAD_TOPIC = "reload"

# Maps CDC operation codes to the warehouse's change types.
CHANGE_TYPES = {"c": "insert", "u": "update", "d": "delete", "r": "read"}

_PAYLOAD_SCHEMA = build_schema("op", before=TEXT_MAP, after=TEXT_MAP)
_ENVELOPE_SCHEMA = build_schema(
    "database", "table", "type", data=TEXT_MAP, before=TEXT_MAP
)


def _topic_part(position: int) -> Column:
    return split_part("topic", lit("."), lit(position))


def captured_records(records: DataFrame) -> DataFrame:
    """Convert topic records, whose ``value`` is the CDC payload, to the ``DB_CHANGES`` schema.

    A topic may carry multiple tables, so each record's ``server.database.table`` is read from its ``origin``
    header, falling back to the ``name``, ``db`` and ``table`` fields of the payload's ``source``.
    """
    source_parts = [
        get_json_object("value", f"$.source.{part}") for part in ("name", "db", "table")
    ]
    origin = coalesce(col("headers")["origin"], concat_ws(".", *source_parts))
    return records.select("seq", "timestamp", origin, "value").toDF(*DB_CHANGES.names)


def is_allowed_topic(
    databases: Sequence[str] = SHOP_DATABASES, tables: Sequence[str] = ()
) -> Column:
    """Check that a CDC record's topic is an allowed ``server.database.table``. Empty ``tables`` allows any table."""
    is_allowed = col("topic").rlike(r"^[^.]+\.[^.]+\.[^.]+\z") & _topic_part(2).isin(
        *databases
    )
    if tables:
        is_allowed &= reduce(
            or_, [col("topic").endswith(f".{table}") for table in tables]
        )
    return is_allowed


def parse_cdc_records(captured: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Parse every CDC record into the change schema. ``change_type`` is null if the payload is invalid."""
    parsed = with_json_object(captured, "body", col("payload"), _PAYLOAD_SCHEMA)
    return parsed.select(
        "seq",
        col("captured_at").alias("timestamp"),
        _topic_part(2).alias("db_name"),
        _topic_part(3).alias("table_name"),
        coalesce(
            *[when(col("body.op") == op, name) for op, name in CHANGE_TYPES.items()]
        ).alias("change_type"),
        drop_null_entries(col("body.before")).alias("before"),
        drop_null_entries(col("body.after")).alias("after"),
        *extra_columns,
    )


def normalize_changes(captured: DataFrame) -> DataFrame:
    """Parse CDC records into changes, dropping those with an invalid payload."""
    return parse_cdc_records(captured).filter(col("change_type").isNotNull())


def get_distinct_changes(captured: DataFrame, *tables: str) -> DataFrame:
    """Return deduplicated shop changes from a stored CDC feed, optionally limited to ``tables``."""
    return normalize_changes(
        captured.filter(is_allowed_topic(tables=tables)).distinct()
    )


def snapshot_to_changes(
    snapshot: DataFrame, database: str, table_name: str
) -> DataFrame:
    """Convert a table snapshot to inserts. They precede the CDC feed, so their ``seq`` is null."""
    pairs = [
        part
        for column in snapshot.columns
        for part in (lit(column), snapshot[column].cast("string"))
    ]
    return snapshot.select(
        lit(None).cast("bigint").alias("seq"),
        current_timestamp().alias("timestamp"),
        lit(database).alias("db_name"),
        lit(table_name).alias("table_name"),
        lit("insert").alias("change_type"),
        lit(None).cast(TEXT_MAP).alias("before"),
        drop_null_entries(create_map(*pairs)).alias("after"),
    )


def change_data() -> Column:
    """Return the ``after`` image, or an empty map if there is none, as for a delete."""
    return coalesce("after", create_map().cast(TEXT_MAP))


def changed_row_id(key: str = "id") -> Column:
    """Return the changed row's key, taken from ``before`` for deletes and from ``after`` otherwise."""
    return when(col("change_type") == "delete", col("before")[key]).otherwise(
        col("after")[key]
    )


def encode_envelope() -> Column:
    """Serialize a change to JSON with ``database``, ``table``, ``type``, ``data`` and, if present, ``before``."""
    return to_json(
        struct(
            col("db_name").alias("database"),
            col("table_name").alias("table"),
            col("change_type").alias("type"),
            change_data().alias("data"),
            "before",
        )
    )


def decode_envelopes(records: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Parse JSON envelopes into changes, keeping only those whose ``data`` is an object (possibly empty).

    Bulk reload rows, which a second CDC tool marks 'bootstrap-insert', are treated as regular inserts.
    """
    parsed = with_json_object(records, "body", col("value"), _ENVELOPE_SCHEMA)
    change_type = when(col("body.type") == "bootstrap-insert", "insert").otherwise(
        col("body.type")
    )
    return parsed.filter(col("body.data").isNotNull()).select(
        "seq",
        "timestamp",
        col("body.database").alias("db_name"),
        col("body.table").alias("table_name"),
        change_type.alias("change_type"),
        drop_null_entries(col("body.before")).alias("before"),
        drop_null_entries(col("body.data")).alias("after"),
        *extra_columns,
    )


def get_reload_changes(captured: DataFrame, topic: str = RELOAD_TOPIC) -> DataFrame:
    """Return deduplicated changes from the second CDC tool's reload topic in a stored feed."""
    reloads = captured.filter(col("topic") == topic).distinct()
    return decode_envelopes(
        reloads.withColumnsRenamed({"captured_at": "timestamp", "payload": "value"})
    )


def get_typed_inserts(changes: DataFrame, schema: StructType) -> DataFrame:
    """Return inserted rows cast to a fact table's schema, with each change's ``seq`` and ``timestamp``."""
    data_schema = StructType([field for field in schema if field.name != "seq"])
    inserts = changes.filter(col("change_type") == "insert")
    return inserts.select("seq", "timestamp", *cast_fields(col("after"), data_schema))


def to_retract_stream(changes: DataFrame, schema: StructType) -> DataFrame:
    """Convert changes to typed add and retract rows, flagged by ``is_add``. An update emits both."""
    change_type = col("change_type")
    images = array(
        struct(
            lit(False).alias("is_add"),
            when(change_type.isin("update", "delete"), col("before")).alias("image"),
        ),
        struct(
            lit(True).alias("is_add"),
            when(change_type != "delete", col("after")).alias("image"),
        ),
    )
    rows = changes.select("seq", "timestamp", inline(images)).filter(
        col("image").isNotNull()
    )
    return rows.select("seq", "timestamp", "is_add", *cast_fields(col("image"), schema))
