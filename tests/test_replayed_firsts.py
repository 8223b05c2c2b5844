"""Test that a replay of any length broadcasts a bounded total of first-seen rows. All test data is synthetic."""

import pytest

from tests.comparing import published, published_seqs
from tests.rows import append_input_file, epoch_ms_at, raw_line, view
from tillhouse.session import configured
from tillhouse.sources.topics import FolderBroker
from tillhouse.streaming import names, traffic
from tillhouse.streaming.deliveries import BATCH_ROWS_SETTING
from tillhouse.streaming.runner import Runner


@pytest.fixture
def broadcasts(spark, monkeypatch):
    """Limit broadcasts to 40 rows and record whether each published batch forced a broadcast join."""
    original_publish = FolderBroker.publish
    broadcast_flags = []

    def record_and_publish(broker, records, commit):
        broadcast_flags.append(
            "BroadcastHashJoin"
            in records._jdf.queryExecution().executedPlan().toString()
        )
        original_publish(broker, records, commit)

    monkeypatch.setattr(FolderBroker, "publish", record_and_publish)
    monkeypatch.setattr(
        "tillhouse.streaming.firsts.MAX_BROADCAST_ROWS", 40, raising=False
    )
    with configured(
        spark, {BATCH_ROWS_SETTING: "60", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield broadcast_flags


@pytest.mark.parametrize(
    ("firsts", "of", "are_few"),
    [(1, 2, False), (3, 5, False), (1, 10, True), (9, 10, True)],
)
def test_unique_visits_use_broadcast_only_if_replay_total_is_within_limit(
    spark, tmp_path, broadcasts, firsts, of, are_few
):
    views = [
        view(seq, seq, mid=f"{seq // of}-{seq % of % firsts}") for seq in range(180)
    ]
    runner = Runner.scratch(spark)
    traffic.find_unique_visits(
        runner, views=append_input_file(tmp_path, "page_log", *views)
    )
    assert published_seqs(runner, names.UNIQUE_VISITS) == [
        seq for seq in range(180) if seq % of < firsts
    ]
    assert broadcasts == [are_few] * 3


def test_clean_log_does_not_broadcast_all_new_devices_in_long_replay(
    spark, tmp_path, broadcasts
):
    events = [
        {
            "common": {"mid": str(n // 2), "is_new": "1"},
            "page": {},
            "ts": epoch_ms_at(n),
        }
        for n in range(120)
    ]
    lines = append_input_file(
        tmp_path, "app_log", *[raw_line(seq, event) for seq, event in enumerate(events)]
    )
    runner = Runner.scratch(spark)
    traffic.clean_log(runner, lines=lines)
    is_new_flags = sorted(
        (row["ts"], row["common"]["is_new"])
        for row in published(runner, names.PAGE_LOG)
    )
    assert is_new_flags == [(epoch_ms_at(n), "0" if n % 2 else "1") for n in range(120)]
    assert broadcasts == [False] * 2
