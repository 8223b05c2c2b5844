"""New-visitor, daily unique visit and bounce logic over stored page views."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when

from tillhouse.functions.times import to_millis, time_bucket_index
from tillhouse.functions.views import is_entry
from tillhouse.operators.relational import join_aggregate

BOUNCE_TIMEOUT = timedelta(seconds=10)


def filter_timestamped_views(views: DataFrame) -> DataFrame:
    """Drop views with a null timestamp, which cannot be ordered or assigned to a day or window."""
    return views.filter(col("ts").isNotNull())


def repair_new_visitor_flags(views: DataFrame) -> DataFrame:
    """Return each view's original flag (``claimed``) and corrected ``is_new``, keeping only a device's earliest '1'."""
    flags = views.select("seq", "mid", "ts", col("common.is_new").alias("claimed"))
    is_flagged_new = col("claimed") == "1"
    earliest = F.min(struct(col("ts").isNull().alias("untimed"), "ts", "seq"))
    first_new_views = (
        flags.filter(is_flagged_new)
        .groupBy("mid")
        .agg(earliest["seq"].alias("seq"), lit(True).alias("upheld"))
    )
    # Join back on the unique seq so that a high-traffic device does not become a hot key.
    joined = flags.join(first_new_views.drop("mid"), "seq", "left")
    is_new = when(is_flagged_new & col("upheld").isNull(), "0").otherwise(
        col("claimed")
    )
    return joined.select(*flags.columns, is_new.alias("is_new"))


def flag_bounces(
    views: DataFrame, *columns: Column | str, timeout: timedelta = BOUNCE_TIMEOUT
) -> DataFrame:
    """Return ``seq``, ``mid``, ``ts``, the given columns and a ``bounced`` flag for each entry view.

    An entry is a bounce unless the same device views a non-entry page less than ``timeout`` later. Views are bucketed
    into time slots of that length, and each entry is joined to one aggregate of the non-entry views in its own slot
    and the next. This spreads a high-traffic device across tasks and avoids a per-device sort.
    """
    views = filter_timestamped_views(views)
    non_entry_views = explode_adjacent_slots(
        views.filter(~is_entry()).select("seq", "mid", "ts"), timeout
    )
    slot_stats = non_entry_views.groupBy("mid", "slot").agg(*slot_aggregates(lit(True)))
    entries = views.filter(is_entry()).select("mid", "seq", "ts", *columns)
    bucketed_entries = entries.withColumn(
        "slot", time_bucket_index(col("ts"), to_millis(timeout))
    )
    joined = join_aggregate(bucketed_entries, slot_stats, ["mid", "slot"], "left")
    return joined.select(*entries.columns, has_bounced(timeout).alias("bounced"))


def explode_adjacent_slots(views: DataFrame, timeout: timedelta) -> DataFrame:
    """Emit each view twice: once for its own ``slot`` (``is_own`` is true) and once for the previous slot."""
    exploded = views.withColumn("is_own", explode(array(lit(True), lit(False))))
    return exploded.withColumn(
        "slot",
        time_bucket_index(col("ts"), to_millis(timeout)) - (~col("is_own")).cast("int"),
    )


def slot_aggregates(is_non_entry: Column) -> list[Column]:
    """Build aggregates for a slot's last non-entry view and the timestamp of the next slot's first.

    Apply these to the output of :func:`explode_adjacent_slots`.
    """
    return [
        F.max(when(col("is_own") & is_non_entry, struct("ts", "seq"))).alias(
            "last_in_slot"
        ),
        F.min(when(~col("is_own") & is_non_entry, col("ts"))).alias("first_in_next"),
    ]


def has_bounced(timeout: timedelta) -> Column:
    """Return true if neither view from :func:`slot_aggregates` follows the entry within ``timeout``."""
    has_follow_up = (col("last_in_slot") > struct("ts", "seq")) | (
        col("first_in_next") - col("ts") < to_millis(timeout)
    )
    return ~has_follow_up.eqNullSafe(True)
