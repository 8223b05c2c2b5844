"""Tests that approximate queries match exact results within their error bounds."""

from tests.comparing import assert_same_rows, connect_duckdb
from tests.rows import append_input_file, make_input_df, timestamp_string_at, view
from tillhouse.analytics import estimates as sketches
from tillhouse.plans import estimates, tickers
from tillhouse.plans import sql_parts as sql


def assert_close_counts(actual_df, exact_sql, data_dir):
    """Assert that the two keys and the count match exactly and the remaining estimates are within 5% or 2."""
    estimated = {row[:3]: row[3:] for row in actual_df.collect()}
    exact = {
        row[:3]: row[3:] for row in connect_duckdb(data_dir).sql(exact_sql).fetchall()
    }
    assert estimated.keys() == exact.keys()
    for key, exact_counts in exact.items():
        assert all(
            abs(estimate - count) <= max(0.05 * count, 2)
            for estimate, count in zip(estimated[key], exact_counts)
        ), key


def test_approx_active_devices_are_within_tolerance(spark, odd_dir):
    exact_sql = f"""
        SELECT dt, ch, count(*), count(DISTINCT mid),
               (SELECT count(DISTINCT mid) FROM {sql.VIEWS} w
                WHERE w.ch IS NOT DISTINCT FROM v.ch AND v.dt - w.dt BETWEEN 0 AND 6)
        FROM {sql.VIEWS} v GROUP BY dt, ch"""
    assert_close_counts(
        estimates.approx_active_devices(spark, odd_dir), exact_sql, odd_dir
    )


def test_device_sketch_stays_compact_and_accurate_at_high_cardinality(spark):
    daily_sketches = sketches.build_device_sketches(
        make_input_df(
            spark, "page_log", [view(i, 0, mid=str(i)) for i in range(60_000)]
        )
    ).cache()
    assert len(daily_sketches.first().devices) < 17_000
    assert (
        abs(
            sketches.estimate_active_devices(daily_sketches).first().day_devices
            - 60_000
        )
        < 3_000
    )


def test_approx_brand_orders_are_within_tolerance(spark, odd_dir):
    exact_sql = f"""SELECT dt, tm_id, count(*), count(DISTINCT order_id), count(DISTINCT user_id)
                FROM {sql.LINES} {sql.PRODUCT_JOIN} GROUP BY ALL"""
    assert_close_counts(
        tickers.approx_brand_orders_stream(spark, odd_dir), exact_sql, odd_dir
    )


def test_dwell_quantiles_are_within_rank_error_bound(spark, tables_dir):
    exact_sql = f"SELECT (dt, page_id), list_sort(list(during_time)) FROM {sql.VIEWS} WHERE during_time NOTNULL GROUP BY 1"
    dwell_times = dict(connect_duckdb(tables_dir).sql(exact_sql).fetchall())
    rows = estimates.approx_dwell_quantiles(spark, tables_dir).collect()
    assert {(row.dt, row.page_id): row.view_ct for row in rows} == {
        key: len(times) for key, times in dwell_times.items()
    }
    for row in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = [
                rank
                for rank, time in enumerate(dwell_times[row.dt, row.page_id], 1)
                if time == estimate
            ]
            assert any(
                abs(rank - quantile * row.view_ct) <= 0.005 * row.view_ct + 1
                for rank in ranks
            )


def test_dwell_quantiles_include_negative_times_and_ignore_nulls(spark):
    views = [
        view(seq, 0, during_time=time) for seq, time in enumerate([-5, -5, 7, None])
    ]
    views.append(view(9, None, during_time=1))
    assert sketches.estimate_dwell_quantiles(
        make_input_df(spark, "page_log", views)
    ).drop("dt").collect() == [(None, 3, -5, 7, 7)]


def test_approx_frequent_keywords_are_within_tolerance(spark, odd_dir):
    exact = dict(
        connect_duckdb(odd_dir)
        .sql(f"SELECT word, count(*) FROM {sql.words(sql.SEARCHES)} GROUP BY word")
        .fetchall()
    )
    total = sum(exact.values())
    estimated = {
        row.keyword: row
        for row in estimates.approx_frequent_keywords(spark, odd_dir).collect()
    }
    assert {
        word for word, count in exact.items() if count >= 0.005 * total
    } <= estimated.keys()
    for word, row in estimated.items():
        assert (
            row.total_ct == total
            and exact[word] >= 0.004 * total
            and abs(row.ct_est - exact[word]) <= 0.001 * total
        )


def test_finds_frequent_words_when_vocabulary_exceeds_sketch_size(spark):
    word_expr = "CASE WHEN id % 200 = 0 THEN 'enough' WHEN id % 260 = 1 THEN 'too rare' ELSE string(id) END AS word"
    (row,) = sketches.find_frequent_words(
        spark.range(1_000_000).selectExpr(word_expr)
    ).collect()
    assert row.keyword == "enough" and abs(row.ct_est - 5_000) <= 1_000


def test_only_late_views_are_dropped_from_closed_windows(spark, tables_dir, caplog):
    bounds_sql = f"""
        SELECT {sql.WINDOW_BOUNDS}, count(*) FILTER (clock < {sql.floor_to('ts', 10000)} + 21000), count(*)
        FROM (SELECT ts, max(ts) OVER (ORDER BY seq) AS clock FROM {sql.VIEWS}) GROUP BY ALL"""
    rows = tickers.late_view_windows_stream(spark, tables_dir).collect()
    counts_by_window = {(stt, edt): view_count for stt, edt, view_count in rows}
    assert len(counts_by_window) == len(rows)
    for stt, edt, on_time_count, total_count in (
        connect_duckdb(tables_dir).sql(bounds_sql).fetchall()
    ):
        assert on_time_count <= counts_by_window.pop((stt, edt), 0) <= total_count
    assert not counts_by_window
    assert "late rows" in caplog.text


def test_window_is_finalized_after_allowed_lateness(spark, tmp_path):
    first_batch = [0, 20.999, None]
    second_batch = [9.999, 21.001, 21.001]
    third_batch = [5, 10, 60]
    append_input_file(
        tmp_path,
        "page_log",
        *[
            view(seq, at)
            for seq, at in enumerate(first_batch + second_batch + third_batch)
        ],
    )
    counts = tickers.late_view_windows_stream(spark, str(tmp_path)).select(
        "stt", "pv_ct"
    )
    assert_same_rows(
        counts,
        [
            (timestamp_string_at(0), 2),
            (timestamp_string_at(10), 1),
            (timestamp_string_at(20), 3),
            (timestamp_string_at(60), 1),
        ],
    )
