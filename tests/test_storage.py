"""Tests for stored tables, topics, scratch space and relational databases."""

from dataclasses import replace
from datetime import date
from itertools import count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    format_string,
    lit,
    raise_error,
    timestamp_millis,
)

from tests.comparing import assert_same_rows
from tests.rows import make_input_df, line
from tillhouse.sources import databases, folders
from tillhouse.sources.tables import Commit, Table
from tillhouse.sources.topics import FolderBroker, from_kafka, to_kafka, to_records

FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (1, 2, 3))


@pytest.fixture
def day_of(spark):
    def make_df(day: date, *values: int):
        return spark.range(1, numPartitions=1).select(
            explode(lit(list(values))).alias("n"), lit(day).alias("dt")
        )

    return make_df


def test_commits_are_idempotent_per_writer(folder, day_of):
    table = Table(folder)
    for value, commit in enumerate(
        [Commit("a", 0), Commit("a", 1), Commit("a", 1), Commit("a", 0), Commit("b", 0)]
    ):
        table.append(day_of(FIRST, value), commit)
    assert_same_rows(table.read().select("n"), [(0,), (1,), (4,)])


def test_failed_write_is_not_visible_and_can_be_retried(spark, folder, day_of):
    table = Table(folder).append(day_of(FIRST, 1))
    with pytest.raises(Exception, match="planned failure"):
        failing_df = day_of(FIRST, 3).withColumn(
            "n", raise_error("planned failure").cast("int")
        )
        table.append(day_of(FIRST, 2).union(failing_df), Commit("job"))
    assert table.read().collect() == [(1, FIRST)]
    assert table.append(day_of(FIRST, 2, 3), Commit("job")).read().count() == 3


def test_partition_overwrite_preserves_other_partitions_and_open_snapshots(
    folder, day_of
):
    table = Table(folder).append(
        day_of(FIRST, 1).union(day_of(SECOND, 2)).union(day_of(THIRD, 3))
    )
    snapshot_df = table.read()
    table.replace(day_of(SECOND, 20), clear=[THIRD])
    assert_same_rows(table.read(), [(1, FIRST), (20, SECOND)])
    assert snapshot_df.count() == 3
    assert [path.split("/")[-1] for path in table.obsolete()] == [
        "000000000001.json",
        f"dt={SECOND}",
        f"dt={THIRD}",
    ]


def test_conflicting_write_is_retried_on_latest_version(folder, day_of, monkeypatch):
    original_publish = Table._publish

    def publish_after_backfill(table, manifest):
        monkeypatch.undo()
        Table(folder).replace(day_of(FIRST, 10))
        original_publish(table, manifest)

    live_table = Table(folder).append(day_of(FIRST, 1))
    monkeypatch.setattr(Table, "_publish", publish_after_backfill)
    assert_same_rows(
        live_table.append(day_of(SECOND, 2)).read(), [(10, FIRST), (2, SECOND)]
    )


def test_reading_one_day_prunes_other_partitions(folder, day_of):
    table = Table(folder).append(day_of(FIRST, 1).union(day_of(SECOND, 2)))
    assert [f"dt={SECOND}" in path for path in table.read([SECOND]).inputFiles()] == [
        True
    ]
    assert table.read([THIRD]).collect() == []


def test_compaction_merges_small_writes_without_rewriting_large_one(spark, folder):
    table = Table(
        folder, lambda df: df.groupBy("id").agg(F.sum("n").alias("n")), max_writes=3
    )
    table.append(spark.range(20_000).withColumn("n", lit(1)))
    base_files = set(table.read().inputFiles())
    for _ in range(6):
        table.append(spark.range(1).withColumn("n", lit(1)))
    assert table.read().agg(F.count("*"), F.max("n")).first() == (20_000, 7)
    assert base_files < set(table.read().inputFiles())
    assert len(table.read().inputFiles()) <= len(base_files) + 2


def test_append_rejects_schema_mismatch(folder, day_of):
    with pytest.raises(ValueError, match="holds"):
        Table(folder).append(day_of(FIRST, 1)).append(
            day_of(FIRST, 1).withColumn("n", lit("text"))
        )


def test_publish_retry_skips_already_committed_topics(spark, folder):
    broker = FolderBroker(folder)
    df = spark.range(2).withColumnRenamed("id", "seq")
    first_df, second_df = (
        to_records(df, topic, lit("{}")) for topic in ("one", "other")
    )
    broker.publish(first_df, Commit("job", 7))
    broker.publish(first_df.union(second_df), Commit("job", 7))
    assert_same_rows(
        broker.read().select("topic", "seq"),
        [("one", 0), ("one", 1), ("other", 0), ("other", 1)],
    )


def test_publish_retry_completes_partial_move(spark, folder, monkeypatch):
    broker = FolderBroker(folder)
    original_move = folders.Location.move_to
    records = to_records(spark.range(12, numPartitions=4).toDF("seq"), "one", lit("{}"))

    def fail_after_first_file(source, target):
        if not source.path.endswith("topic=one"):
            return original_move(source, target)
        first_file = source.names()[0]
        original_move(source / first_file, target.make_folder() / first_file)
        raise OSError("planned failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="planned"):
        patch.setattr(folders.Location, "move_to", fail_after_first_file)
        broker.publish(records, Commit("job", 7))
    assert broker.read("one").count() == 3
    for file_count in (3, 5):
        broker.publish(records.repartition(file_count), Commit("job", 7))
        assert_same_rows(broker.read().select("seq"), [(seq,) for seq in range(12)])


def to_kafka_records(messages):
    metadata = {
        "partition": lit(3),
        "offset": lit(2).cast("bigint"),
        "timestamp": timestamp_millis(lit(0)),
    }
    return messages.withColumns({**metadata, "value": col("value").cast("binary")})


def test_records_round_trip_through_kafka_schema(spark):
    df = spark.sql(
        "VALUES (5L, TIMESTAMP '2024-03-01 12:00:00.000001'), (NULL, TIMESTAMP '2024-03-02')"
    )
    records = to_records(
        df.toDF("seq", "timestamp"), "topic", lit("红\n"), reason=lit("why")
    )
    assert (
        from_kafka(to_kafka_records(to_kafka(records))).collect() == records.collect()
    )


def test_external_message_seq_is_derived_from_offset_and_partition(spark):
    duplicate_headers = "array(struct('trace' AS key, X'31' AS value), struct('trace' AS key, X'32' AS value))"
    messages = spark.sql(
        f"VALUES ('t', 'v', NULL), ('t', 'v', {duplicate_headers}) AS messages(topic, value, headers)"
    )
    actual = from_kafka(to_kafka_records(messages)).select("seq", "headers").collect()
    assert actual == [(2 * 65_536 + 3, {}), (2 * 65_536 + 3, {"trace": "1"})]


def test_cluster_requires_configured_scratch_folder(spark, monkeypatch):
    monkeypatch.setattr(folders, "SCRATCH_SETTING", "spark.tillhouse.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(folders, "is_local", lambda _: False)
    with pytest.raises(ValueError, match="all executors share"):
        folders.create_scratch_folder(spark)


@pytest.fixture(scope="module")
def database(spark):
    """Return an embedded database that runs in the test JVM."""
    return databases.get_session_database(spark)


def test_jdbc_read_preserves_values_regardless_of_partitioning(spark, database):
    edge_cases = [
        line(1, None, 0, "99999999999999.99", sku_name="红'" * 20_000),
        line(2, -5, 0, sku_name=""),
        line(3, 9, 0),
    ]
    df = make_input_df(spark, "order_detail", edge_cases * 2)
    databases.insert(df, database, "scanned")
    for partition_column in (None, "order_id"):
        actual_df = databases.read_jdbc_query(
            spark,
            database,
            "SELECT * FROM scanned",
            partition_column,
            to_camel_case=True,
        )
        assert actual_df.columns[:2] == ["id", "orderId"]
        assert_same_rows(actual_df, df)


def test_camel_case():
    assert list(
        map(databases.camel_case, ["SPLIT_TOTAL_AMOUNT", "iso_3166_2", "a__b_"])
    ) == [
        "splitTotalAmount",
        "iso31662",
        "aB",
    ]


def test_export_is_idempotent_across_job_and_task_retries(spark, database, monkeypatch):
    original_insert = databases.insert
    monkeypatch.setattr(
        databases,
        "insert",
        lambda df, *args, **kwargs: original_insert(df.union(df), *args, **kwargs),
    )
    df = spark.sql(
        "VALUES ('a', NULL, 123456789012345678901234.56, array(1)), ('a', 'x', 0, NULL), ('b', 'x', NULL, NULL)"
    ).toDF("stt", "ch", "amount", "order_ids")
    for batch_df in (df.filter("stt = 'a'"), df, df, df.limit(0)):
        databases.export_new_rows(
            batch_df, database, "exported", key=["stt", "ch"], exclude=["order_ids"]
        )
    assert_same_rows(
        databases.read_jdbc_query(spark, database, "SELECT * FROM exported"),
        df.drop("order_ids"),
    )


def test_export_commits_per_key_range_and_resumes_after_failure(
    spark, database, monkeypatch
):
    df = spark.range(100).select(
        format_string("%02d", col("id") % 50).alias("stt"), "id"
    )
    database = replace(database, rows_per_commit=30)
    original_append = databases._append_missing
    calls = count()

    def fail_on_third_call(*args):
        if next(calls) == 2:
            raise ConnectionError
        original_append(*args)

    monkeypatch.setattr(databases, "_append_missing", fail_on_third_call)
    with pytest.raises(ConnectionError):
        databases.export_new_rows(df, database, "ranged", key=["stt", "id"])
    assert (
        40
        < databases.read_jdbc_query(spark, database, "SELECT * FROM ranged").count()
        < 60
    )
    databases.export_new_rows(df, database, "ranged", key=["stt", "id"])
    assert_same_rows(
        databases.read_jdbc_query(spark, database, "SELECT * FROM ranged"), df
    )


def test_export_rejects_oversized_strings_and_null_range_keys(spark, database):
    df = spark.sql("VALUES ('abc'), ('ab😀'), (NULL) AS rows(stt)")
    with pytest.raises(
        ValueError, match="stt is null in 1 rows; stt exceeds VARCHAR.3. in 1 rows"
    ):
        databases.export_new_rows(
            df, replace(database, text_type="VARCHAR(3)"), "refused", key=["stt"]
        )
