"""Test streaming jobs across input batches: late data, buffering, state eviction and updates made mid-stream.

Each repeated call of a job restarts it from its checkpoint.
"""

import time
from datetime import timedelta
from decimal import Decimal
from itertools import count

import pytest

from tests.comparing import assert_same_rows, published, published_seqs
from tests.rows import (
    DAY,
    order_event,
    cdc_record,
    append_input_file,
    header,
    line,
    epoch_ms_at,
    raw_line,
    search,
    timestamp_string_at,
    view,
)
from tillhouse.sources.tables import Table
from tillhouse.streaming import changes, eager_join, names, tickers, traffic
from tillhouse.streaming.runner import Mode, Runner


def state_rows_removed(runner: Runner) -> int:
    progress = runner.jobs[-1].query.recentProgress
    return sum(
        operator.numRowsRemoved
        for batch in progress
        for operator in batch.stateOperators
    )


def test_clean_log_persists_device_state_and_preserves_unknown_fields(runner, tmp_path):
    first = {"common": {"mid": "m", "is_new": "1"}, "start": {}, "ts": 1}
    second = {
        "common": {"mid": "m", "is_new": 1, "extra": [1, None]},
        "page": {"page_id": "home"},
        "displays": [{"item": 7, "slot": {"row": 2}}],
        "trial": {"share": 0.25},
        "ts": 2,
    }
    duplicate_key_json = '{"ts":0,"ts":3,"common":{"mid":"m","is_new":"1"}}'
    traffic.clean_log(
        runner,
        lines=append_input_file(
            tmp_path, "app_log", raw_line(1, first), raw_line(2, " cut off\n")
        ),
    )
    traffic.clean_log(
        runner,
        lines=append_input_file(
            tmp_path, "app_log", raw_line(3, second), raw_line(4, duplicate_key_json)
        ),
    )

    assert published(runner, names.START_LOG) == [first]
    assert published(runner, names.PAGE_LOG) == [
        second | {"common": second["common"] | {"is_new": "0"}},
        {"ts": 3, "common": {"mid": "m", "is_new": "0"}},
    ]
    assert published(runner, names.DISPLAY_LOG) == [
        {
            "item": 7,
            "slot": {"row": 2},
            "pos": 1,
            "page_id": "home",
            "mid": "m",
            "is_new": "0",
            "ts": 2,
        }
    ]
    dirty_records = (
        runner.broker.read(names.DIRTY_LOG).select("value", "headers").collect()
    )
    assert dirty_records == [(" cut off\n", {"reason": "not_object"})]


def test_unique_visits_accept_late_rows_from_previous_day_and_evict_older_state(
    runner, tmp_path
):
    for batch in (
        [view(1, 50), view(2, 40), view(3, DAY)],
        [view(4, 30), view(5, 30, mid="straggler")],
        [view(6, 3 * DAY)],
    ):
        traffic.find_unique_visits(
            runner, views=append_input_file(tmp_path, "page_log", *batch)
        )
    assert state_rows_removed(runner) == 3

    traffic.find_unique_visits(
        runner, views=append_input_file(tmp_path, "page_log", view(7, 60))
    )
    assert published_seqs(runner, names.UNIQUE_VISITS) == [1, 3, 5, 6]
    assert runner.late_rows == {"find-unique-visits": 1}


def test_far_future_event_is_counted_without_making_other_rows_late(runner, tmp_path):
    for batch in ([view(1, 0), view(2, 100 * 365 * DAY)], [view(3, DAY)]):
        traffic.find_unique_visits(
            runner, views=append_input_file(tmp_path, "page_log", *batch)
        )
    assert published_seqs(runner, names.UNIQUE_VISITS) == [1, 2, 3]
    assert runner.early_rows == {"find-unique-visits": 1}


def test_pending_entry_views_persist_across_restarts_and_late_views_are_reported(
    runner, tmp_path
):
    traffic.find_bounces(
        runner,
        views=append_input_file(
            tmp_path, "page_log", view(1, 8, mid="stays"), view(2, 8, mid="leaves")
        ),
    )
    assert published_seqs(runner, names.BOUNCES) == []

    traffic.find_bounces(
        runner,
        views=append_input_file(
            tmp_path, "page_log", view(3, 17, "home", "stays"), view(4, 60)
        ),
    )
    assert published_seqs(runner, names.BOUNCES) == [2]

    runner.mode = Mode.DRAIN
    traffic.find_bounces(
        runner, views=append_input_file(tmp_path, "page_log", view(5, 9, mid="late"))
    )
    assert published_seqs(runner, names.BOUNCES) == [2, 4]
    assert runner.late_rows["find-bounces"] > 0

    runner.mode = Mode.LIVE
    with pytest.raises(ValueError, match="has been drained"):
        traffic.find_bounces(runner, views=append_input_file(tmp_path, "page_log"))


def test_late_order_updates_stored_running_totals(runner, folder, tmp_path):
    for order_id, event_time in ((1, 3600), (2, 0)):
        headers = append_input_file(
            tmp_path, "order_info", header(order_id, event_time, f"{order_id}.00")
        )
        lines = append_input_file(
            tmp_path, "order_detail", line(order_id, order_id, event_time)
        )
        tickers.tick_sales(
            runner, headers=headers, lines=lines, table=(folder / "ticker").path
        )
    ticker_df = Table(folder / "ticker").read().select("stt", "running_amount")
    assert_same_rows(
        ticker_df,
        [(timestamp_string_at(0), Decimal(2)), (timestamp_string_at(3600), Decimal(3))],
    )


def test_restart_does_not_duplicate_snapshot_or_redelivered_cdc_record(
    runner, tmp_path
):
    snapshots = {"user_info": append_input_file(tmp_path, "dim_user_info", {"id": "1"})}
    first, second = (
        cdc_record(seq, "user_info", "u", {"id": 1}, at=seq * 3600) for seq in (1, 2)
    )
    for batch in ([first, second], [first]):
        cdc_path = append_input_file(tmp_path, "db_changes", *batch)
        changes.ingest_changes(
            runner, captured=cdc_path, start="initial", snapshots=snapshots
        )
    assert [envelope["type"] for envelope in published(runner, names.RAW_CHANGES)] == [
        "insert",
        "update",
        "update",
    ]


def test_counts_are_updated_as_lines_arrive(runner, tmp_path):
    for name, text in (("first", "1,a\n,b\n1,c\n"), ("second", "1,d\n")):
        (tmp_path / name).write_text(text)
        tickers.count_csv_rows(runner, lines=str(tmp_path))
    assert published(runner, names.RUNNING_COUNTS) == [
        {"ct": 1},
        {"id": 1, "ct": 2},
        {"id": 1, "ct": 3},
    ]
    assert_same_rows(tickers.read_latest_counts(runner.broker), [(None, 1), (1, 3)])


def test_page_table_supports_windowed_sql_aggregation(runner, tmp_path):
    lines = [
        raw_line(seq, {"page": {}, "ts": epoch_ms_at(event_time)})
        for seq, event_time in enumerate((0, 9.999, 10, 60))
    ]
    sql = """SELECT unix_millis(window.start) AS start, count(*) AS ct
             FROM pages GROUP BY window(event_time, '10 seconds')"""
    traffic.query_page_table(
        runner,
        lines=append_input_file(tmp_path, "app_log", *lines),
        name="pages",
        sql=sql,
    )
    assert published(runner, names.QUERY_RESULTS) == [
        {"start": epoch_ms_at(0), "ct": 2},
        {"start": epoch_ms_at(10), "ct": 1},
    ]


def test_eager_join_retracts_on_match_evicts_idle_orders_and_accepts_late_rows(
    runner, tmp_path
):
    def run_join(headers, lines):
        paths = append_input_file(
            tmp_path, "header_arrivals", *headers
        ), append_input_file(tmp_path, "line_arrivals", *lines)
        eager_join.pair_arrivals_eagerly(runner, headers=paths[0], lines=paths[1])

    run_join([order_event(1, 1, 0), order_event(2, 2, 0)], [order_event(1, 3, 0)])
    run_join(
        [order_event(3, 4, 60)],
        [order_event(2, 1, 9.999), order_event(3, 2, 10), order_event(4, 4, 60)],
    )
    assert state_rows_removed(runner) == 3
    run_join([order_event(4, 3, 1)], [])

    fields = ("changed_at", "is_add", "header_seq", "line_seq")
    expected = [(0, True, 1, None), (9.999, False, 1, None), (9.999, True, 1, 2)]
    expected += [
        (0, True, 2, None),
        (10, True, None, 3),
        (0, True, None, 1),
        (1, True, 4, None),
    ]
    expected += [(60, True, 3, None), (60, False, 3, None), (60, True, 3, 4)]
    assert_same_rows(
        [
            tuple(map(row.get, fields))
            for row in published(runner, names.ORDER_PAIR_CHANGES)
        ],
        [(epoch_ms_at(changed_at), *change) for changed_at, *change in expected],
    )


def test_eager_join_emits_every_row_regardless_of_event_time(runner, tmp_path):
    bad_timestamp_headers = [
        header(2, 0, create_time=None),
        header(3, 0, create_time="2099-01-01 00:00:00"),
    ]
    headers = append_input_file(
        tmp_path, "order_info", header(1, 0), header(1, 0), *bad_timestamp_headers
    )
    lines = append_input_file(
        tmp_path, "order_detail", line(7, 1, 9_000), line(8, None, 0), line(9, None, 0)
    )
    eager_join.pair_orders_eagerly(
        runner, headers=headers, lines=lines, forget_after=timedelta(milliseconds=1)
    )
    append_input_file(tmp_path, "order_detail", line(10, 3, 0))
    eager_join.pair_orders_eagerly(
        runner, headers=headers, lines=lines, forget_after=timedelta(milliseconds=1)
    )
    rows = published(runner, names.ORDER_PAIR_CHANGES)
    unmatched = [
        (True, 2, None),
        (True, 3, None),
        (True, None, 8),
        (True, None, 9),
        (True, None, 10),
    ]
    assert_same_rows(
        [(row["is_add"], row.get("order_id"), row.get("detail_id")) for row in rows],
        [(True, 1, None), (False, 1, None), (True, 1, 7)] * 2 + unmatched,
    )


def test_live_job_closes_windows_by_processing_time_when_idle_timeout_is_set(
    runner, folder, tmp_path
):
    runner.mode, runner.trigger_every, runner.idle_after = (
        Mode.LIVE,
        timedelta(milliseconds=200),
        timedelta(minutes=1),
    )
    table = Table(folder / "counts")
    deadline = time.monotonic() + 120
    tickers.count_views(
        runner,
        views=append_input_file(tmp_path, "page_log", view(1, 0)),
        table=table.root.path,
    )
    runner.wait(until=lambda: bool(table.days()) or time.monotonic() > deadline)
    assert table.read().select("stt", "pv_ct").collect() == [
        (timestamp_string_at(0), 1)
    ]
