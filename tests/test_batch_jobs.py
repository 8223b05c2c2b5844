"""Tests for backfills, merges, reports and the CLI."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_matches_sql, assert_same_rows, to_row_multiset
from tests.rows import (
    cdc_record,
    append_input_file,
    make_input_df,
    line,
    timestamp_string_at,
    view,
)
from tillhouse import cli, commands
from tillhouse.analytics import lifetime
from tillhouse.backfill import SUMMARIES, backfill
from tillhouse.details import rebuild_details
from tillhouse.operators import reports
from tillhouse.operators.dimension_store import DimensionStore
from tillhouse.plans.dimensions import DIM_SKU_MERGE_DELETES_SQL
from tillhouse.plans.logs import LOG_QUARANTINE_SQL
from tillhouse.sources.databases import get_session_database
from tillhouse.sources.folders import Location
from tillhouse.sources.inputs import get_input_path
from tillhouse.sources.tables import Table
from tillhouse.sources.topics import FolderBroker
from tillhouse.streaming import traffic

ONE_DAY = date(2024, 3, 1)


@pytest.fixture(scope="module")
def warehouse(spark, odd_dir, tmp_path_factory) -> Location:
    location = Location(spark, str(tmp_path_factory.mktemp("warehouse")))
    cli.main(["backfill", "--data-dir", odd_dir, "--warehouse", location.path])
    return location


@pytest.mark.parametrize("day", [ONE_DAY, date(2024, 3, 2)])
def test_single_day_backfill_is_idempotent_and_rewrites_only_its_partition(
    spark, odd_dir, warehouse, day
):
    tables = [Table(warehouse / name) for name in SUMMARIES]
    snapshots = [
        (to_row_multiset(table.read().drop("ts")), table.manifest().writes)
        for table in tables
    ]
    backfill(
        spark, data_dir=odd_dir, warehouse=warehouse.path, first_day=day, last_day=day
    )
    for table, (rows, writes) in zip(tables, snapshots):
        assert to_row_multiset(table.read().drop("ts")) == rows
        assert [
            partition
            for partition, current in table.manifest().writes.items()
            if current != writes[partition]
        ] == [str(day)]


def test_backfill_clears_in_range_partitions_with_no_source_rows(
    spark, odd_dir, folder, tmp_path
):
    options = {"warehouse": (folder / "warehouse").path, "tables": ["visitor_stats"]}
    backfill(spark, data_dir=odd_dir, **options)
    append_input_file(tmp_path, "page_log", view(1, 0))
    backfill(spark, data_dir=folder.path, first_day=date(2024, 1, 1), **options)
    assert [
        day
        for day in Table(folder / "warehouse" / "visitor_stats").days()
        if day.year > 1970
    ] == [ONE_DAY]


def test_backfill_rejects_input_schema_mismatch(spark, folder):
    views = make_input_df(spark, "page_log", [view(1, 0)])
    mismatched_columns = {
        "ts": col("ts").cast("string"),
        "page": col("page").dropFields("item"),
    }
    views.withColumns(mismatched_columns).write.parquet(
        get_input_path(folder.path, "page_log")
    )
    with pytest.raises(
        ValueError,
        match="page_log.page.item is missing; page_log.ts is string, not bigint",
    ):
        backfill(
            spark, data_dir=folder.path, warehouse=folder.path, tables=["visitor_stats"]
        )


@pytest.mark.parametrize("name", commands.REPORTS)
def test_single_day_report_prunes_other_partitions(spark, warehouse, name):
    table_name, build_report = commands.REPORTS[name]
    report_df = commands.report(spark, name=name, warehouse=warehouse.path, day=ONE_DAY)
    assert {f"dt={ONE_DAY}" in path for path in report_df.inputFiles()} == {True}
    assert_same_rows(
        report_df,
        build_report(Table(warehouse / table_name).read()).filter(col("dt") == ONE_DAY),
    )


def test_reports_return_zeros_for_day_without_rows(spark, warehouse):
    options = {"warehouse": warehouse.path, "day": date(2000, 1, 1)}
    assert commands.report(spark, name="gmv", **options).collect() == [
        (options["day"], 0)
    ]
    hourly_df = commands.report(spark, name="hourly-traffic", **options)
    assert_same_rows(
        hourly_df, [(options["day"], f"{hour:02d}", 0, 0, 0, 0) for hour in range(24)]
    )


def test_keywords_are_ranked_by_their_unweighted_counts(spark):
    stats = spark.sql(
        "VALUES (1, 'a', 'CLICK', 5), (1, 'b', 'SEARCH', 2) AS stats(dt, keyword, source, ct)"
    )
    assert reports.top_keywords(stats, limit=1).collect() == [(1, 1, "a", 5, 5)]


def test_rerunning_daily_merge_applies_only_new_cdc_records(spark, folder):
    def make_cdc_df(*seqs):
        order_line = {"sku_id": 1, "sku_num": 2, "create_time": timestamp_string_at(0)}
        return make_input_df(
            spark,
            "db_changes",
            [cdc_record(seq, "order_detail", "c", order_line) for seq in seqs],
        )

    table = lifetime.totals_table(folder)
    for cdc_df in (make_cdc_df(1, 1), make_cdc_df(1, 1), make_cdc_df(1, 1, 2, 1)):
        lifetime.initialize_totals(
            table, make_input_df(spark, "order_detail", [line(9, 9, -60)] * 2)
        )
        lifetime.merge_day(table, cdc_df, ONE_DAY)
    assert table.read().collect() == [
        (1, 3, 5, 10, timestamp_string_at(-60), timestamp_string_at(0))
    ]


@pytest.mark.parametrize(
    "job", [*cli.STREAMING_JOBS, *cli.BATCH_JOBS], ids=lambda job: job.__name__
)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert "inputs, outputs and settings" in capsys.readouterr().out


def test_streaming_job_accepts_inputs_outputs_and_settings_as_cli_options(
    folder, tmp_path
):
    views_path = append_input_file(tmp_path, "page_log", view(1, 0), view(2, 5, "home"))
    runtime_args = [
        "--topics",
        f"{tmp_path}/topics",
        "--checkpoints",
        f"{tmp_path}/checkpoints",
        "--mode",
        "drain",
    ]
    cli.main(
        [
            "find-bounces",
            *runtime_args,
            "--views",
            views_path,
            "--output",
            "quick",
            "--timeout",
            "5s",
        ]
    )
    assert FolderBroker(folder / "topics").read().select("topic", "seq").collect() == [
        ("quick", 1)
    ]


def test_dimension_load_and_merge_are_idempotent(odd_dir, folder, capsys):
    source_args = [
        "--captured",
        get_input_path(odd_dir, "db_changes"),
        "--source-table",
        "sku_info",
    ]
    for _ in range(2):
        cli.main(["load-dimensions", "--data-dir", odd_dir, "--store", folder.path])
        cli.main(
            [
                "merge-dimension",
                *source_args,
                "--store",
                folder.path,
                "--name",
                "dim_sku_info",
                "--apply-deletes",
            ]
        )
    sku_table = DimensionStore(folder).table("dim_sku_info")
    assert_matches_sql(sku_table.read(), DIM_SKU_MERGE_DELETES_SQL, odd_dir)

    cli.main(["list-obsolete", "--table", sku_table.root.path])
    assert ["_manifests" in path for path in capsys.readouterr().out.split()] == [
        True
    ] * 3


def test_quarantine_log_is_idempotent(odd_dir, folder):
    for _ in range(2):
        cli.main(
            [
                "quarantine-log",
                "--lines",
                get_input_path(odd_dir, "app_log"),
                "--table",
                folder.path,
            ]
        )
    assert_matches_sql(Table(folder).read(), LOG_QUARANTINE_SQL, odd_dir)


def test_partition_round_trips_through_database_export_and_scan(
    spark, warehouse, tmp_path
):
    database = get_session_database(spark)
    summary = warehouse / "province_stats"
    target_args = [
        "--url",
        database.url,
        "--text-type",
        database.text_type,
        "--table",
        "served",
    ]
    key_args = ["--key", "stt", "province_id"]
    output_path = f"{tmp_path}/rows"
    cli.main(
        [
            "export-summary",
            "--summary",
            summary.path,
            "--days",
            str(ONE_DAY),
            *target_args,
            *key_args,
        ]
    )
    cli.main(
        [
            "scan-database",
            "--url",
            database.url,
            "--query",
            "SELECT * FROM served",
            "--save-to",
            output_path,
        ]
    )
    assert_same_rows(
        spark.read.parquet(output_path), Table(summary).read([ONE_DAY]).drop("dt")
    )


def test_results_are_printed_or_saved(spark, odd_dir, warehouse, tmp_path, capsys):
    cli.main(
        [
            "report",
            "--name",
            "top-brands",
            "--warehouse",
            warehouse.path,
            "--day",
            str(ONE_DAY),
            "--limit",
            "2",
        ]
    )
    assert capsys.readouterr().out.count(str(ONE_DAY)) == 2
    cli.main(
        [
            "query",
            "--name",
            "device_retention",
            "--data-dir",
            odd_dir,
            "--save-to",
            f"{tmp_path}/result",
        ]
    )
    assert "retention" in spark.read.parquet(f"{tmp_path}/result").columns
