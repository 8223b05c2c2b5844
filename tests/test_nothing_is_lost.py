"""Test that late, future-dated and unusually formatted rows reach their outputs unchanged with the CLI defaults.

All test data is synthetic.
"""

from decimal import Decimal

import pytest

from tests.comparing import assert_same_rows, published_seqs
from tests.rows import (
    DAY,
    NOON_MS,
    cdc_record,
    click,
    append_input_file,
    header,
    line,
    rule,
    timestamp_string_at,
    view,
)
from tillhouse import cli
from tillhouse.sources.tables import Table
from tillhouse.streaming import names

FUTURE = 100 * 365 * DAY


@pytest.fixture
def command(runner):
    """Return a function that runs a job through the CLI, using the topics and checkpoints of ``runner``."""

    def run(job: str, mode: str = "catch-up", **options: str) -> None:
        options |= {
            "topics": runner.broker.root.path,
            "checkpoints": runner.checkpoints.path,
            "mode": mode,
        }
        cli.main([job, *[f"--{name}={value}" for name, value in options.items()]])

    return run


@pytest.mark.parametrize(
    "options", [{}, {"remember": "1h"}], ids=["for good", "for an hour"]
)
def test_cdc_record_is_published_exactly_once_regardless_of_capture_time(
    command, runner, tmp_path, options
):
    first, future, late = (
        cdc_record(seq, "t", "c", {"id": seq}, at=capture_time)
        for seq, capture_time in enumerate((0, FUTURE, -9 * DAY), 1)
    )
    rules = append_input_file(
        tmp_path, "route_rules", rule(0, "t", "insert", "kafka", "facts", "id")
    )
    for batch in ([first, future, first], [late, first, future]):
        command(
            "ingest-changes",
            captured=append_input_file(tmp_path, "db_changes", *batch),
            **options,
        )
        command("route-changes", rules=rules, **options)
    assert (
        published_seqs(runner, names.RAW_CHANGES)
        == published_seqs(runner, "facts")
        == [1, 2, 3]
    )


def test_live_metrics_include_order_and_click_arriving_three_days_late(
    command, folder, tmp_path
):
    for seq, event_time in ((1, 3 * DAY), (2, 0)):
        headers = append_input_file(
            tmp_path, "order_info", header(seq, event_time, f"{seq}.00")
        )
        lines = append_input_file(tmp_path, "order_detail", line(seq, seq, event_time))
        command(
            "tick-sales", headers=headers, lines=lines, table=(folder / "ticker").path
        )
        command(
            "rank-hot-skus",
            views=append_input_file(tmp_path, "page_log", click(seq, event_time, seq)),
            table=(folder / "hot").path,
        )
    ticker_df = Table(folder / "ticker").read().select("stt", "running_amount")
    assert_same_rows(
        ticker_df,
        [
            (timestamp_string_at(0), Decimal(2)),
            (timestamp_string_at(3 * DAY), Decimal(1)),
        ],
    )
    assert_same_rows(Table(folder / "hot").read().select("sku_id"), [(1,), (2,)] * 6)


def test_future_dated_view_is_buffered_without_closing_other_windows(
    command, folder, tmp_path
):
    table = Table(folder / "counts")
    command(
        "count-views",
        views=append_input_file(tmp_path, "page_log", view(1, 0), view(2, FUTURE)),
        table=table.root.path,
    )
    assert table.read().collect() == []
    command(
        "count-views",
        "drain",
        views=append_input_file(tmp_path, "page_log", view(3, 1)),
        table=table.root.path,
    )
    assert_same_rows(
        table.read().select("stt", "pv_ct"),
        [(timestamp_string_at(0), 2), (timestamp_string_at(FUTURE), 1)],
    )


def test_out_of_range_timestamps_are_compared_without_clamping(answer, tmp_path):
    micros, max_ts = NOON_MS * 1000, 2**63 - 1
    events = [
        (micros, None),
        (micros + 10**8, "home"),
        (micros + 10**9 - 1, None),
        (micros + 10**9, "home"),
    ]
    views = [
        view(seq, 0, previous_page) | {"ts": ts}
        for seq, (ts, previous_page) in enumerate(events)
    ]
    boundary_views = [
        view(4, 0, mid="last") | {"ts": max_ts},
        view(5, 0, mid="first") | {"ts": -max_ts},
    ]
    append_input_file(
        tmp_path, "page_log", *views, *boundary_views, view(6, 0, mid="sane")
    )

    assert_same_rows(
        answer("bounce_stream", "seq", "ts"),
        [(0, micros), (4, max_ts), (5, -max_ts), (6, NOON_MS)],
    )
    assert_same_rows(
        answer("unique_visit_stream", "ts"),
        [(micros,), (max_ts,), (-max_ts,), (NOON_MS,)],
    )
    assert answer("landing_bounce_rates", "uj_ct").groupBy().sum().first()[0] == 4
    busy_devices_df = answer("busy_devices", "rank_no", "peak_ct", "peak_ts")
    assert_same_rows(
        busy_devices_df,
        [(1, 2, micros + 10**9), (2, 1, -max_ts), (3, 1, max_ts), (4, 1, NOON_MS)],
    )
    assert_same_rows(
        answer("late_row_audit", "max_lag_ms"), [(0,), (max_ts,), (max_ts - NOON_MS,)]
    )
