"""Clickstream queries on how devices navigate the shop."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import graphs, journeys
from tillhouse.plans import sql_parts as sql
from tillhouse.sources.inputs import read_input


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize page views, returning each session's landing page, exit page, view count and duration."""
    return journeys.visits(read_input(spark, data_dir, "page_log"))


VISIT_SESSIONS_SQL = f"""
SELECT mid, first(seq ORDER BY ts, seq) AS first_seq, min(ts) AS start_ts, max(ts) AS end_ts,
       first(page_id ORDER BY ts, seq) AS landing_page, last(page_id ORDER BY ts, seq) AS exit_page,
       first(ch ORDER BY ts, seq) AS ch, bool_or(is_entry) AS has_entry, count(*) AS pv_ct,
       count(DISTINCT page_id) AS page_ct, {sql.count_sum('during_time')} AS dur_sum
FROM (SELECT *, sum(is_entry::INT) OVER (PARTITION BY mid ORDER BY ts, seq) AS visit FROM {sql.VIEWS})
GROUP BY mid, visit
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions per day."""
    return journeys.page_transitions(read_input(spark, data_dir, "page_log"))


PAGE_TRANSITIONS_SQL = f"""
SELECT *, view_ct / sum(view_ct) OVER (PARTITION BY dt, from_page) AS share
FROM (SELECT dt, nullif(last_page_id, '') AS from_page, page_id AS to_page, count(*) AS view_ct,
             count(DISTINCT mid) AS device_ct FROM {sql.VIEWS} GROUP BY ALL)
"""


def landing_bounce_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounce rate per channel and landing page."""
    return journeys.landing_bounce_rates(read_input(spark, data_dir, "page_log"))


LANDING_BOUNCE_RATES_SQL = f"""
SELECT *, ({sql.divide_half_up('uj_ct * 10000', 'sv_ct')} * 0.01)::DECIMAL(5,2) AS bounce_pct
FROM (SELECT ch, page_id AS landing_page, count(*) AS sv_ct, count(*) FILTER (is_bounce) AS uj_ct
      FROM {sql.FLAGGED_VIEWS} WHERE is_entry GROUP BY ALL)
"""


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per day at each funnel step: product page, cart, checkout and payment."""
    return journeys.compute_funnel(read_input(spark, data_dir, "page_log"))


CHECKOUT_FUNNEL_SQL = f"""
WITH steps(step_no, page_id, pattern) AS (
    VALUES (1, 'good_detail', '1'), (2, 'cart', '1.*2'), (3, 'trade', '1.*2.*3'), (4, 'payment', '1.*2.*3.*4')
), paths AS (
    SELECT dt, string_agg(coalesce(step_no, 0), '' ORDER BY ts, seq) AS path
    FROM {sql.VIEWS} LEFT JOIN steps USING (page_id) GROUP BY dt, mid
)
SELECT dt, step_no, page_id, count(*) FILTER (regexp_matches(path, pattern)) AS device_ct FROM paths, steps GROUP BY ALL
"""


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily device retention for each first-visit cohort."""
    return journeys.retention(read_input(spark, data_dir, "page_log"))


DEVICE_RETENTION_SQL = f"""
WITH visits AS (SELECT mid, dt, min(dt) OVER (PARTITION BY mid) AS cohort_day FROM {sql.VIEWS} WHERE is_entry)
SELECT *, device_ct / cohort_size AS retention
FROM (SELECT cohort_day, (dt - cohort_day)::INT AS day_offset, count(DISTINCT mid) AS device_ct
      FROM visits GROUP BY ALL)
JOIN (SELECT cohort_day, count(DISTINCT mid) AS cohort_size FROM visits GROUP BY ALL) USING (cohort_day)
"""


def display_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SKU impression click-through rates by page and position; a click is the next view opening that SKU."""
    return journeys.display_click_through(read_input(spark, data_dir, "page_log"))


DISPLAY_CLICK_THROUGH_SQL = f"""
SELECT page_id, pos::INT AS pos, count(*) AS display_ct,
       count(*) FILTER ({sql.whole('shown.item')} = opened) AS click_ct, click_ct / display_ct AS click_rate
FROM (SELECT page_id, opened, unnest(displays) AS shown, generate_subscripts(displays, 1) AS pos
      FROM (SELECT *, lead(clicked) OVER (PARTITION BY mid ORDER BY ts, seq) AS opened FROM {sql.VIEWS}))
WHERE shown.item_type = 'sku_id' AND {sql.whole('shown.item')} IS NOT NULL GROUP BY page_id, pos
"""


def busy_devices(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Return the top devices by peak page views in a one-minute sliding window."""
    return journeys.find_busiest_devices(
        read_input(spark, data_dir, "page_log"), limit=limit
    )


_DEVICE_PEAKS_SQL = f"""
    SELECT mid, max(density) AS peak_ct, first(ts ORDER BY density DESC, ts) AS peak_ts, count(*) AS pv_ct,
           count(DISTINCT nullif(uid, '')) AS user_ct
    FROM (SELECT *, count(*) OVER (PARTITION BY mid ORDER BY ts RANGE 59999 PRECEDING) AS density FROM {sql.VIEWS})
    GROUP BY mid"""

BUSY_DEVICES_SQL = f"""
SELECT rank_no, * EXCLUDE (rank_no) FROM {sql.top_n_per_group(_DEVICE_PEAKS_SQL, 'true', 'peak_ct DESC, mid', 50)}
"""


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic for every combination of version, channel, area and new-visitor flag, with subtotals."""
    return journeys.traffic_cube(read_input(spark, data_dir, "page_log"))


TRAFFIC_CUBE_SQL = f"""
SELECT dt, grouping(vc, ch, ar, is_new)::INT AS rolled_up, vc, ch, ar, is_new, count(*) AS pv_ct,
       count(*) FILTER (is_entry) AS sv_ct, count(DISTINCT mid) AS device_ct, {sql.count_sum('during_time')} AS dur_sum
FROM {sql.VIEWS} GROUP BY dt, CUBE (vc, ch, ar, is_new)
"""


def device_user_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each device to a connected component of devices linked by shared logins."""
    return graphs.group_linked_devices(read_input(spark, data_dir, "page_log"))


def sku_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's centrality in the product-to-product browsing graph."""
    return graphs.rank_skus_by_browsing(read_input(spark, data_dir, "page_log"))
