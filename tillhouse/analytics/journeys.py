"""Clickstream analytics by device. Views without a timestamp are skipped, and resent views are not deduplicated."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    bit_get,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    nullif,
    posexplode,
    row_number,
    stack,
    struct,
    transform,
    try_add,
    when,
)

from tillhouse.functions.dashboard import bounce_rate_percent
from tillhouse.functions.numbers import total
from tillhouse.functions.times import local_day, to_millis, time_bucket_index
from tillhouse.functions.views import (
    SEGMENT_COLUMNS,
    clicked_sku,
    displayed_sku,
    is_entry,
    segment,
)
from tillhouse.operators.relational import broadcast_if_small, join_aggregate
from tillhouse.operators.timeline import (
    Timeline,
    reverse_sort_key,
    running_max,
    slice_rows,
    running_sum,
)
from tillhouse.operators.visitors import flag_bounces, filter_timestamped_views
from tillhouse.sources.folders import materialize

CHECKOUT_STEPS = ("good_detail", "cart", "trade", "payment")


def _event_date() -> Column:
    return local_day(col("ts")).alias("dt")


def visits(views: DataFrame) -> DataFrame:
    """Sessionize page views, returning one row per visit.

    A visit starts at a device's first view and at every entry view. There is no inactivity timeout.
    """
    page_views = filter_timestamped_views(views).select(
        "mid",
        "ts",
        "seq",
        "page.page_id",
        "page.during_time",
        "common.ch",
        is_entry().alias("is_entry"),
    )
    timeline = Timeline.of(page_views, ["mid"], ["ts", "seq"])
    page_views = timeline.with_earlier(
        last_entry=timeline.latest(where=col("is_entry"))
    ).rows
    # Views before a device's first entry get a null visit ID and are grouped into one visit.
    visit_id = when(col("is_entry"), col("seq")).otherwise(col("last_entry.seq"))
    return (
        page_views.groupBy("mid", visit_id.alias("visit"))
        .agg(
            F.min(struct("ts", "seq", "page_id", "ch", "is_entry")).alias("first"),
            F.max(struct("ts", "seq", "page_id")).alias("last"),
            count("*").alias("pv_ct"),
            count_distinct("page_id").alias("page_ct"),
            total("during_time").alias("dur_sum"),
        )
        .select(
            "mid",
            col("first.seq").alias("first_seq"),
            col("first.ts").alias("start_ts"),
            col("last.ts").alias("end_ts"),
            col("first.page_id").alias("landing_page"),
            col("last.page_id").alias("exit_page"),
            "first.ch",
            col("first.is_entry").alias("has_entry"),
            "pv_ct",
            "page_ct",
            "dur_sum",
        )
    )


def page_transitions(views: DataFrame) -> DataFrame:
    """Count daily page transitions and their share per source page. A null ``from_page`` marks an entry."""
    transitions = filter_timestamped_views(views).groupBy(
        _event_date(),
        nullif("page.last_page_id", lit("")).alias("from_page"),
        col("page.page_id").alias("to_page"),
    )
    counts = transitions.agg(
        count("*").alias("view_ct"), count_distinct("mid").alias("device_ct")
    )
    return counts.withColumn(
        "share",
        col("view_ct") / F.sum("view_ct").over(Window.partitionBy("dt", "from_page")),
    )


def landing_bounce_rates(views: DataFrame) -> DataFrame:
    """Compute entry count, bounce count and bounce rate per channel and landing page."""
    entries = flag_bounces(
        views, col("common.ch").alias("ch"), col("page.page_id").alias("landing_page")
    )
    counts = entries.groupBy("ch", "landing_page").agg(
        count("*").alias("sv_ct"), count_if("bounced").alias("uj_ct")
    )
    return counts.withColumn(
        "bounce_pct",
        bounce_rate_percent(col("uj_ct"), col("sv_ct")).cast("decimal(5,2)"),
    )


def compute_funnel(
    views: DataFrame, pages: Sequence[str] = CHECKOUT_STEPS
) -> DataFrame:
    """Count the devices that reach each funnel step in order per day, allowing other pages between steps."""
    views = filter_timestamped_views(views)
    step = array_position(lit(list(pages)), col("page.page_id")).alias("step")
    funnel_views = views.filter(col("page.page_id").isin(*pages)).select(
        "mid", _event_date(), "ts", "seq", step
    )

    # A view reaches its step if it is the first step, or if an earlier view reached the previous step.
    timeline = Timeline.of(
        funnel_views.withColumn("reached", when(col("step") == 1, 1)),
        ["mid", "dt"],
        ["ts", "seq"],
    )
    reached_step = coalesce(
        "reached", when(col("step") == col("so_far") + 1, col("step"))
    )
    for _ in pages[1:]:
        timeline = timeline.with_earlier(so_far=running_max(col("reached"))).transform(
            lambda df: df.withColumn("reached", reached_step)
        )
    max_step_counts = (
        timeline.rows.groupBy("mid", "dt")
        .agg(F.max("reached").alias("reached"))
        .groupBy("dt", "reached")
        .count()
    )

    all_day_counts = max_step_counts.unionByName(
        views.select(_event_date()).distinct(), allowMissingColumns=True
    )
    return (
        all_day_counts.select(
            "*", posexplode(lit(list(pages))).alias("index", "page_id")
        )
        .groupBy("dt", (col("index") + 1).alias("step_no"), "page_id")
        .agg(
            total(when(col("reached") > col("index"), col("count"))).alias("device_ct")
        )
    )


def retention(views: DataFrame) -> DataFrame:
    """Compute cohort retention: devices that first visited on ``cohort_day`` and visit ``day_offset`` days later."""
    # There is one row per device and day, so window partitions stay small even for the busiest device.
    visit_days = (
        filter_timestamped_views(views)
        .filter(is_entry())
        .select("mid", _event_date())
        .distinct()
    )
    cohort_counts = (
        visit_days.withColumn("cohort_day", F.min("dt").over(Window.partitionBy("mid")))
        .groupBy("cohort_day", datediff("dt", "cohort_day").alias("day_offset"))
        .agg(count("*").alias("device_ct"))
        .withColumn(
            "cohort_size", F.max("device_ct").over(Window.partitionBy("cohort_day"))
        )
    )
    return cohort_counts.withColumn("retention", col("device_ct") / col("cohort_size"))


def display_click_through(views: DataFrame) -> DataFrame:
    """Compute the click-through rate per page and display position.

    An impression counts as clicked if the device's next view opens the displayed SKU.
    """
    page_views = filter_timestamped_views(views).select(
        "mid",
        reverse_sort_key("ts").alias("back_ts"),
        reverse_sort_key("seq").alias("back_seq"),
        "page.page_id",
        clicked_sku().alias("clicked"),
        transform("displays", displayed_sku).alias("shown"),
    )
    reverse_timeline = Timeline.of(page_views, ["mid"], ["back_ts", "back_seq"])
    impressions = reverse_timeline.with_earlier(
        next=reverse_timeline.latest("clicked")
    ).rows.select(
        "page_id", "next.clicked", posexplode("shown").alias("index", "sku_id")
    )
    counts = (
        impressions.filter(col("sku_id").isNotNull())
        .groupBy("page_id", (col("index") + 1).alias("pos"))
        .agg(
            count("*").alias("display_ct"),
            count_if(col("sku_id") == col("clicked")).alias("click_ct"),
        )
    )
    return counts.withColumn("click_rate", col("click_ct") / col("display_ct"))


def find_busiest_devices(
    views: DataFrame, window_size: timedelta = timedelta(minutes=1), limit: int = 50
) -> DataFrame:
    """Find the devices with the most views in any sliding window: likely bots and shared placeholder IDs.

    Each view emits +1 at its timestamp and -1 after ``window_size``, so the window count is a running sum.
    """
    views = filter_timestamped_views(views).select("mid", "ts", "common.uid")
    expiry_ts = try_add("ts", lit(to_millis(window_size)))
    deltas = materialize(
        join_aggregate(
            views,
            _find_candidate_devices(views, window_size, limit),
            ["mid"],
            "left_semi",
        )
        .select(
            "mid", stack(lit(2), "ts", lit(1), expiry_ts, lit(-1)).alias("at", "shift")
        )
        .filter(col("at").isNotNull())
        .groupBy("mid", "at")
        .agg(F.sum("shift").alias("shift"), count_if(col("shift") > 0).alias("pv_ct"))
    )
    running_counts = (
        Timeline.of(deltas, ["mid"], ["at"])
        .with_earlier(before=running_sum(col("shift")))
        .rows
    )
    views_in_window = coalesce("before", lit(0)) + col("shift")
    peak = F.max(
        struct(views_in_window.alias("ct"), reverse_sort_key("at").alias("back_at"))
    )
    sort_order = [desc("peak_ct"), asc("mid")]
    top_devices = (
        running_counts.filter(col("pv_ct") > 0)
        .groupBy("mid")
        .agg(
            peak["ct"].alias("peak_ct"),
            reverse_sort_key(peak["back_at"]).alias("peak_ts"),
            F.sum("pv_ct").alias("pv_ct"),
        )
        .orderBy(*sort_order)
        .limit(limit)
        .withColumn("rank_no", row_number().over(Window.orderBy(*sort_order)))
    )
    return (
        views.join(broadcast_if_small(top_devices, limit), "mid")
        .groupBy("rank_no", "mid", "peak_ct", "peak_ts", "pv_ct")
        .agg(count_distinct(nullif("uid", lit(""))).alias("user_ct"))
    )


def _find_candidate_devices(
    views: DataFrame, window_size: timedelta, limit: int
) -> DataFrame:
    """Return only the devices that could rank in the top ``limit`` by peak view count.

    A sliding window overlaps at most two tumbling windows of the same size, so a device's peak is between one
    and two times its largest tumbling-window count.
    """
    bucket_counts = views.groupBy(
        "mid", time_bucket_index(col("ts"), to_millis(window_size))
    ).count()
    devices = materialize(
        bucket_counts.groupBy("mid").agg(F.max("count").alias("fullest"))
    )
    threshold = (
        devices.orderBy(desc("fullest")).limit(limit).agg(F.min("fullest")).scalar()
    )
    return devices.filter(2 * col("fullest") >= threshold).select("mid")


def traffic_cube(views: DataFrame) -> DataFrame:
    """Aggregate daily traffic for every subset of the segment columns; ``rolled_up`` is a bitmask of those omitted.

    ``cube`` with a distinct count would shuffle sixteen copies of every device-day. Instead, this repartitions once
    by day and device, then expands and deduplicates the grouping sets within each partition. The partition count
    is based on the number of views, because Spark would size partitions by shuffle bytes before the 16x expansion.
    """
    spark = views.sparkSession
    num_partitions = max(
        views.count() // slice_rows(spark) + 1, spark.sparkContext.defaultParallelism
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("pv_ct", "sv_ct", "dur_sum")]
    device_days = (
        filter_timestamped_views(views)
        .groupBy(_event_date(), "mid", *segment())
        .agg(
            count("*").alias("pv_ct"),
            count_if(is_entry()).alias("sv_ct"),
            total("page.during_time").alias("dur_sum"),
        )
        .repartition(num_partitions, "dt", "mid")
    )
    expanded = device_days.withColumn(
        "rolled_up", explode(lit(list(range(2 ** len(SEGMENT_COLUMNS)))))
    ).withColumns(
        {
            name: when(bit_get("rolled_up", lit(bit)) == 0, col(name))
            for bit, name in enumerate(SEGMENT_COLUMNS[::-1])
        }
    )
    group_cols = ("dt", "rolled_up", *SEGMENT_COLUMNS)
    cube = (
        expanded.groupBy(*group_cols, "mid")
        .agg(*sum_exprs)
        .groupBy(*group_cols)
        .agg(*sum_exprs, count("*").alias("device_ct"))
    )
    return cube.select(*group_cols, "pv_ct", "sv_ct", "device_ct", "dur_sum")
