"""Row history derived from the CDC feed: latest images, version history and point-in-time lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    struct,
    unix_millis,
    when,
)

from tillhouse.functions.numbers import amount, whole_number
from tillhouse.functions.times import local_day
from tillhouse.operators.changes import changed_row_id
from tillhouse.operators.dimensions import SKUS, DimensionSource, lookup, prune_by_keys
from tillhouse.operators.relational import all_not_null, union_all
from tillhouse.operators.timeline import Timeline, running_sum
from tillhouse.sources.folders import materialize


def to_row_images(changes: DataFrame) -> DataFrame:
    """Convert each change to the row's full new ``image``, which is null for a delete."""
    image = when(col("change_type") != "delete", col("after"))
    images = changes.select(
        "table_name",
        changed_row_id().alias("row_id"),
        col("seq").alias("last_seq"),
        image.alias("image"),
    )
    return images.filter(all_not_null("row_id"))


def latest_images(images: DataFrame) -> DataFrame:
    """Return each row's latest image. Tombstones are kept so that older changes cannot restore deleted rows."""
    latest = max_by("image", struct("last_seq"))
    return images.groupBy("table_name", "row_id").agg(
        F.max("last_seq").alias("last_seq"), latest.alias("image")
    )


def build_version_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Build a dimension's SCD Type 2 history, with ``version_no``, ``from_seq`` and ``to_seq``.

    The snapshot row is the first version and has a null ``from_seq``. No-op updates do not create a version.
    """
    columns = [name for name in snapshot.columns if name != "id"]
    new_state = struct(*[col("after")[name].alias(name) for name in columns])
    updates = changes.select(
        changed_row_id().alias("id"),
        "seq",
        when(col("change_type") != "delete", new_state).alias("state"),
    )
    states = union_all(
        materialize(updates.filter(all_not_null("id"))),
        snapshot.select("id", struct(*columns).alias("state")),
    )

    history = Timeline.of(states, ["id"], ["seq"])
    starts_version = col("state").isNotNull()
    transitions = (
        history.with_earlier(previous=history.latest("state"))
        .transform(
            lambda df: df.filter(~col("state").eqNullSafe(col("previous.state")))
        )
        .with_earlier(versions_before=running_sum(starts_version.cast("int")))
        .rows.withColumn(
            "versions_before", coalesce("versions_before", lit(0)).cast("int")
        )
    )
    # A transition opens a new version, closes the previous one, or both. Pair the boundaries by version number.
    boundaries = transitions.withColumn(
        "opens", explode(array(lit(True), lit(False)))
    ).filter(
        when(col("opens"), starts_version).otherwise(col("previous.state").isNotNull())
    )
    return (
        boundaries.groupBy(
            "id",
            (col("versions_before") + col("opens").cast("int")).alias("version_no"),
        )
        .agg(
            F.max(when(col("opens"), col("seq"))).alias("from_seq"),
            F.max(when(~col("opens"), col("seq"))).alias("to_seq"),
            F.max(when(col("opens"), col("state"))).alias("state"),
        )
        .select("id", "version_no", "from_seq", "to_seq", "state.*")
    )


def aggregate_status_transitions(order_changes: DataFrame) -> DataFrame:
    """Aggregate order transition counts and time spent in the previous status, by day and status pair."""
    statuses = order_changes.filter(col("change_type").isin("insert", "update")).select(
        col("after")["id"].alias("id"),
        "seq",
        unix_millis("timestamp").alias("ts"),
        col("after")["order_status"].alias("status"),
    )
    history = Timeline.of(
        materialize(statuses.filter(all_not_null("id", "status"))), ["id"], ["seq"]
    )
    transitions = (
        history.with_earlier(previous=history.latest("status"))
        .transform(
            lambda df: df.filter(~col("status").eqNullSafe(col("previous.status")))
        )
        .with_earlier(origin=history.latest("status", "ts"))
        .rows.filter(col("origin").isNotNull())
    )
    dwell_ms = col("ts") - col("origin.ts")
    return transitions.groupBy(
        local_day(col("ts")).alias("dt"),
        col("origin.status").alias("from_status"),
        col("status").alias("to_status"),
    ).agg(
        count("*").alias("transition_ct"),
        avg(dwell_ms).alias("avg_stay_ms"),
        F.max(dwell_ms).alias("max_stay_ms"),
    )


def get_sku_changes(changes: DataFrame) -> DataFrame:
    """Return the inserts and updates to ``sku_info``."""
    return changes.filter(
        (col("table_name") == "sku_info") & col("change_type").isin("insert", "update")
    )


def join_lines_with_sku_as_of(
    changes: DataFrame, dimensions: DimensionSource
) -> DataFrame:
    """Join each inserted order line with the SKU name and price as of its ``seq``.

    ``dimensions`` must reflect the state before the earliest change in ``changes``.
    """
    columns = ("sku_name", "price")
    after = col("after")
    lines = changes.filter(
        (col("table_name") == "order_detail") & (col("change_type") == "insert")
    ).select(
        "seq",
        whole_number(after["id"]).alias("detail_id"),
        whole_number(after["sku_id"]).alias("sku_id"),
        lit(True).alias("is_line"),
    )
    updates = get_sku_changes(changes).select(
        "seq", after["id"].alias("sku"), *[after[name].alias(name) for name in columns]
    )
    skus = prune_by_keys(dimensions, lines)(SKUS)

    history = Timeline.of(
        union_all(lines.withColumn("sku", col("sku_id").cast("string")), updates),
        ["sku"],
        ["seq"],
    )
    latest_values = {
        f"edited_{name}": history.latest(
            name, where=col("sku").isNotNull() & col(name).isNotNull()
        )
        for name in columns
    }
    lines = history.with_earlier(**latest_values).rows.filter("is_line")
    lines = lookup(
        lines, "sku_id", skus, stored_name=col("sku_name"), stored_price=col("price")
    )
    return lines.select(
        "seq",
        "detail_id",
        "sku_id",
        coalesce("edited_sku_name.sku_name", "stored_name").alias("sku_name"),
        amount(coalesce("edited_price.price", "stored_price")).alias("sku_price"),
    )
