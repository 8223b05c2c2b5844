"""Boundary tests for queries, with hand-computed expected results. All data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.comparing import assert_same_rows
from tests.rows import (
    DAY,
    action,
    cdc_record,
    click,
    append_input_file,
    header,
    line,
    epoch_ms_at,
    payment,
    rule,
    search,
    timestamp_string_at,
    view,
)
from tillhouse import commands

FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (1, 2, 3))
MIDNIGHT = DAY // 2


@pytest.fixture
def given(tmp_path):
    return lambda **tables: [
        append_input_file(tmp_path, name, *rows) for name, rows in tables.items()
    ]


def test_sessions_span_inactivity_and_midnight_until_next_entry(given, answer):
    steps = [
        (0, "x", "a"),
        (0, "", "b"),
        (DAY, "b", "b"),
        (DAY, "b", None),
        (None, None, "z"),
        (DAY + 1, None, "c"),
    ]
    given(
        page_log=[
            view(seq, offset, referrer, page_id=page)
            for seq, (offset, referrer, page) in enumerate(steps)
        ]
    )
    sessions = answer(
        "visit_sessions",
        "first_seq",
        "end_ts",
        "exit_page",
        "has_entry",
        "pv_ct",
        "page_ct",
    )
    expected = [
        (0, epoch_ms_at(0), "a", False, 1, 1),
        (1, epoch_ms_at(DAY), None, True, 3, 1),
    ]
    assert_same_rows(sessions, [*expected, (5, epoch_ms_at(DAY + 1), "c", True, 1, 1)])
    transitions = [
        ("x", "a", 1.0),
        (None, "b", 1.0),
        ("b", "b", 0.5),
        ("b", None, 0.5),
        (None, "c", 1.0),
    ]
    assert_same_rows(
        answer("page_transitions", "from_page", "to_page", "share"), transitions
    )
    cube = answer("traffic_cube", "dt", "pv_ct", "sv_ct", "device_ct")
    assert_same_rows(cube, [(FIRST, 2, 1, 1), (SECOND, 3, 1, 1)] * 16)


def test_entry_bounces_unless_followed_in_under_ten_seconds(given, answer):
    given(
        page_log=[
            *[
                view(1, 9, mid="saved"),
                view(2, 10, mid="saved"),
                view(3, 18.999, "home", "saved"),
            ],
            *[view(4, 0, mid="slow"), view(5, 10, "home", "slow")],
            *[
                view(6, 0, "home", "tied"),
                view(7, 0, mid="tied"),
                view(8, 0, "home", "tied"),
                view(9, 0, mid="tied"),
            ],
            view(10, -3600, mid="tied"),
        ]
    )
    assert_same_rows(
        answer("landing_bounce_rates", "sv_ct", "uj_ct", "bounce_pct"), [(6, 3, 50)]
    )
    # The unique visit is chosen by arrival order, not event time.
    hourly_df = (
        answer("report_hourly_traffic")
        .filter("pv_ct > 0")
        .select("hr", "uv_ct", "pv_ct", "uj_ct")
    )
    assert_same_rows(hourly_df, [("11", 0, 1, 1), ("12", 3, 9, 2)])


def test_funnel_requires_ordered_steps_on_same_day(given, answer):
    page_paths = {
        "whole": "cart good_detail home cart trade payment",
        "skips": "good_detail trade cart",
    }
    steps = [(mid, page) for mid, pages in page_paths.items() for page in pages.split()]
    views = [
        view(seq, 0, mid=mid, page_id=page) for seq, (mid, page) in enumerate(steps)
    ]
    given(page_log=[*views, view(99, MIDNIGHT + DAY, mid="skips", page_id="trade")])
    expected = [
        (FIRST, 1, 2),
        (FIRST, 2, 2),
        (FIRST, 3, 1),
        (FIRST, 4, 1),
        *[(THIRD, step, 0) for step in (1, 2, 3, 4)],
    ]
    assert_same_rows(answer("checkout_funnel", "dt", "step_no", "device_ct"), expected)
    assert_same_rows(
        answer("device_retention"), [(FIRST, 0, 2, 2, 1.0), (FIRST, 2, 1, 2, 0.5)]
    )


def test_one_minute_window_excludes_start_and_includes_end(given, answer):
    given(
        page_log=[
            view(seq, offset)
            for seq, offset in enumerate((0, 60, 119.999, 119.999, 500, 500, 500))
        ]
    )
    assert_same_rows(
        answer("busy_devices", "peak_ct", "peak_ts", "pv_ct"),
        [(3, epoch_ms_at(119.999), 7)],
    )


def test_only_next_view_counts_as_click_through(given, answer):
    items = ("7", "activity_id"), ("7", "sku_id"), ("8", "sku_id")
    displays = [{"item": item, "item_type": item_type} for item, item_type in items]
    given(
        page_log=[
            view(1, 0) | {"displays": displays},
            click(2, DAY, 7),
            click(3, DAY, 8),
        ]
    )
    assert_same_rows(
        answer("display_click_through", "pos", "display_ct", "click_ct"),
        [(2, 1, 1), (3, 1, 0)],
    )
    assert_same_rows(
        answer("sku_scorecard", "sku_id", "click_rate", "pay_rate"),
        [(7, 1.0, None), (8, 1.0, None)],
    )


def test_backfill_keeps_only_earliest_new_visitor_flag(given, answer):
    flags = [(None, "1"), (0, "0"), (2, "1"), (1, "1"), (3, "yes")]
    given(
        page_log=[
            view(seq, offset, common={"is_new": flag})
            for seq, (offset, flag) in enumerate(flags)
        ]
    )
    assert_same_rows(
        answer("new_visitor_flag_backfill", "seq", "is_new"),
        enumerate(["0", "0", "0", "1", "yes"]),
    )


def test_extracts_keywords_and_unknown_terms_from_searches_and_product_names(
    given, answer
):
    given(
        page_log=[search(1, 0, "甲乙手机丙 甲乙TV"), click(2, 0, 1), click(3, 0, 2)],
        lexicon=[{"word": "手机"}],
        dim_sku_info=[{"id": "1", "sku_name": "tv Tv"}],
    )
    assert_same_rows(answer("unknown_search_terms"), [("甲乙", 2, 1)])
    search_counts = [
        ("SEARCH", word, count)
        for word, count in {"甲": 2, "乙": 2, "手机": 1, "丙": 1, "tv": 1}.items()
    ]
    assert_same_rows(
        answer("keyword_stats_all_sources", "source", "keyword", "ct"),
        [*search_counts, ("CLICK", "tv", 2)],
    )


def test_search_and_cart_attribution_windows_are_inclusive(given, answer):
    searches = [(-1800, "1"), (-1800, "1"), (0.001, "1"), (-1800.001, "2"), (0, "02")]
    given(
        page_log=[
            search(seq, offset, "tv", common={"uid": uid})
            for seq, (offset, uid) in enumerate(searches)
        ],
        order_info=[header(1, 0, user_id=1), header(2, 0, user_id=2)] * 2,
        order_detail=[line(1, 1, 5)],
        sku_actions=[
            action(i, "cart", offset, user_id=1)
            for i, offset in enumerate((-DAY - 1, -DAY, 0, 1))
        ]
        * 2,
    )
    attribution_df = answer(
        "search_order_attribution", "order_id", "search_seq", "lag_ms"
    )
    assert_same_rows(attribution_df, [(1, 1, 1_800_000), (2, None, None)])
    conversion_df = answer(
        "cart_to_order_conversion", "dt", "action_ct", "converted_ct"
    )
    assert_same_rows(conversion_df, [(date(2024, 2, 29), 2, 1), (FIRST, 2, 1)])


def test_audits_report_join_losses_amount_mismatches_and_late_rows(given, answer):
    given(
        order_info=[
            header(1, 0, "40.00"),
            header(2, 0, "0.00"),
            header(3, 0, "10.01", create_time="soon"),
        ],
        order_detail=[
            line(1, 1, -6),
            line(2, 1, -5),
            line(3, 1, 5),
            *[line(4, 1, 6)] * 2,
        ],
        payment_info=[
            payment(1, 1, -1),
            payment(2, 1, 900, total_amount=Decimal(40)),
            payment(3, 1, 901),
        ],
        sku_actions=[action(1, "refund", 0, order_id=2, refund_amount=Decimal("0.01"))],
    )
    given(
        order_detail=[line(5, 3, 0), line(6, None, 0)], payment_info=[payment(4, 2, 0)]
    )
    dropped_lines = [
        (1, "too_early", -6),
        (4, "too_late", 6),
        (5, "bad_time", None),
        (6, "no_order", None),
    ]
    dropped_payments = [(1, "too_early", -1), (3, "too_late", 901), (4, "no_lines", 0)]
    assert_same_rows(
        answer("interval_join_losses", "id", "reason", "gap_seconds"),
        dropped_lines + dropped_payments,
    )
    flags = answer(
        "order_amount_reconciliation",
        "order_id",
        "lines_differ",
        "payments_differ",
        "over_refunded",
    )
    assert_same_rows(flags, [(2, False, False, True), (3, True, False, False)])
    lateness = answer("late_row_audit").filter("topic = 'order_detail'").drop("topic")
    assert_same_rows(lateness, [(FIRST, 7, 2, 2, 6_000)])


def test_builds_version_history_and_detects_cdc_gaps(given, answer):
    old_sku = {"id": 1, "price": "1"}
    new_sku = {"id": "1", "price": "2", "tm_id": None}
    events = [
        ("u", old_sku, old_sku),
        ("u", new_sku, old_sku),
        ("d", None, old_sku | {"b": ""}),
        ("u", new_sku, new_sku),
        ("c", new_sku),
    ]
    changes = [
        cdc_record(seq, "sku_info", *event) for seq, event in enumerate(events, 1)
    ]
    pickup_delete = cdc_record(6, "pickup_point", "d", None, {"point_code": "p"})
    given(
        db_changes=[*changes, *changes, pickup_delete],
        dim_sku_info=[{"id": "1", "price": "1"}],
    )
    versions = answer(
        "sku_version_history", "version_no", "from_seq", "to_seq", "price"
    )
    assert_same_rows(versions, [(1, None, 2, "1"), (2, 2, 3, "2"), (3, 4, None, "2")])
    gaps = [
        (1, None, "no_start", ""),
        (3, 2, "missed_update", "b,price"),
        (4, 3, "missed_insert", ""),
    ]
    gaps += [(5, 4, "missed_delete", ""), (6, None, "no_start", "")]
    assert_same_rows(
        answer("change_gap_audit", "seq", "prev_seq", "reason", "differing"), gaps
    )


def test_status_duration_starts_at_first_change_with_that_status(given, answer):
    order = {
        "id": "1",
        "total_amount": "1.005",
        "create_time": timestamp_string_at(MIDNIGHT),
    }
    events = [
        ("c", "1001", 0),
        ("u", "1001", 5),
        ("u", None, 6),
        ("r", "1003", 7),
        ("u", "1002", MIDNIGHT),
    ]
    changes = [
        (op, order | {"order_status": status}, None, offset)
        for op, status, offset in events
    ]
    given(
        db_changes=[
            cdc_record(seq, "order_info", *change) for seq, change in enumerate(changes)
        ]
    )
    duration_ms = MIDNIGHT * 1000
    assert_same_rows(
        answer("order_status_transitions"),
        [(SECOND, "1001", "1002", 1, float(duration_ms), duration_ms)],
    )
    typed_df = answer(
        "typed_orders_from_feed",
        "id",
        "total_amount",
        "create_hour",
        "day_key",
        "create_ts",
    )
    assert_same_rows(typed_df, [(1, None, "00", 20240302, epoch_ms_at(MIDNIGHT))])


def test_changes_use_point_in_time_rule_and_bootstrap_uses_latest_rule(given, answer):
    bootstrap_payload = (
        '{"table":"t","type":"bootstrap-insert","data":{"id":1,"a":2,"b":3}}'
    )
    changes = [
        cdc_record(seq, "t", "c", {"id": 1, "a": "", "b": 2, "c": None})
        for seq in (2, 3, 5)
    ]
    given(
        db_changes=[
            cdc_record(1, "t", "c", topic="reload", payload=bootstrap_payload),
            *changes,
        ],
        route_rules=[
            rule(seq, "t", "insert", "hbase", "dim_t", cols)
            for seq, cols in ((2, "id,c"), (4, "id,a, b"))
        ],
    )
    assert_same_rows(
        answer("unrouted_changes", "seq", "reason"),
        [(1, "other_source"), (2, "no_rule")],
    )
    assert_same_rows(
        answer("change_routing_stream", "seq", "data"), [(3, "id=1"), (5, "a=|id=1")]
    )
    assert_same_rows(answer("bootstrap_routing", "seq", "data"), [(1, "a=2|id=1")])
    old_rule_rows = [
        (2, "id", "kept"),
        (2, "a", "dropped"),
        (2, "b", "dropped"),
        (2, "c", "never_filled"),
    ]
    new_rule_rows = [
        (4, "id", "kept"),
        (4, "a", "not_stored"),
        (4, "b", "dropped"),
        (4, " b", "never_filled"),
    ]
    assert_same_rows(
        answer("routing_field_audit", "rule_seq", "field_name", "status"),
        old_rule_rows + new_rule_rows,
    )


def test_model_accepts_split_day_and_warns_without_training_data(
    spark, given, tmp_path, caplog
):
    year = 365 * DAY
    entries = [
        view(2 * n, year + n * 3600, mid=str(n), common={"ch": str(n % 2)})
        for n in range(40)
    ]
    given(
        page_log=entries
        + [view(2 * n + 1, year + n * 3600, "home", str(n)) for n in range(0, 40, 2)]
    )
    options = {"name": "bounce_model", "data_dir": str(tmp_path)}
    commands.query(spark, **options)
    assert "every row gets the base rate" in caplog.text
    predictions = commands.query(spark, **options, split_day=date(2025, 3, 2)).collect()
    assert len(predictions) == 28 and all(
        (row.p_bounce > 0.5) == row.bounced for row in predictions
    )
    with pytest.raises(ValueError, match="takes no as_of"):
        commands.query(spark, **options, as_of=FIRST)
