"""Change data capture (CDC) streaming jobs: ingestion, routing, dimension upserts and table mirroring.

``captured`` and ``rules`` each accept a topic name or a table path. None of these jobs drops late-arriving changes.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions.documents import decode
from tillhouse.functions.times import to_interval_string
from tillhouse.operators import changes as feed
from tillhouse.operators import history
from tillhouse.operators.dimension_store import TableDefinition, DimensionStore
from tillhouse.operators.dimensions import DIMENSION_COLUMNS, SKUS, stored_dimensions
from tillhouse.operators.routing import DIMENSION_SINK, FACT_SINK, route
from tillhouse.schemas import DB_CHANGES, DIM_SKU_INFO, ROUTE_RULES
from tillhouse.session import run_in_parallel
from tillhouse.sources.folders import Location, unique_name
from tillhouse.sources.tables import Commit, Table
from tillhouse.sources.topics import (
    TOPIC_NAME_PATTERN,
    is_topic,
    to_json_records,
    to_records,
)
from tillhouse.streaming import names
from tillhouse.streaming.runner import Job, MicroBatch, Mode, Runner, unchanged

USER_SCHEMA = "id BIGINT, login_name STRING, user_level STRING, gender STRING"

BatchHandler = Callable[[DataFrame, Commit], None]


def _process_deduplicated_records(
    job: Job, records: DataFrame, remember: timedelta | None, handler: BatchHandler
) -> None:
    """Deduplicate by ``seq`` (or content hash for snapshot rows, which have none) and pass each batch to ``handler``.

    Late records are not dropped. State holds one short key per record, indefinitely or for the processing-time TTL
    ``remember``. Replay mode needs no state because it delivers all copies of a record in the same batch.
    """
    content_hash = unhex(sha2(to_json(struct(*records.columns)), 256))
    keyed_df = records.withColumn("content", when(col("seq").isNull(), content_hash))
    dedup_keys = ["seq", "content"]
    if job.runner.mode == Mode.REPLAY:
        job.write(keyed_df, lambda df, commit: handler(df.distinct(), commit))
        return
    if remember is None:
        deduplicated_df = keyed_df.dropDuplicates(dedup_keys)
    else:
        watermarked_df = keyed_df.withColumn(
            "read_at", current_timestamp()
        ).withWatermark("read_at", to_interval_string(remember))
        deduplicated_df = watermarked_df.dropDuplicatesWithinWatermark(dedup_keys)
    job.each_batch(
        lambda batch: handler(batch["rows"], batch.commit), rows=deduplicated_df
    )


def _process_changes(
    job: Job,
    captured: str,
    remember: timedelta | None,
    handler: BatchHandler,
    tables: Sequence[str] = (),
    databases: Sequence[str] = feed.SHOP_DATABASES,
) -> None:
    to_cdc_records = feed.captured_records if is_topic(captured) else unchanged
    is_allowed = feed.is_allowed_topic(databases, tables)
    allowed_df = job.in_order(
        captured, DB_CHANGES, lambda df: to_cdc_records(df).filter(is_allowed)
    )
    _process_deduplicated_records(
        job,
        allowed_df,
        remember,
        lambda df, commit: handler(feed.normalize_changes(df), commit),
    )


def ingest_changes(
    runner: Runner,
    *,
    captured: str,
    output: str = names.RAW_CHANGES,
    databases: Sequence[str] = feed.SHOP_DATABASES,
    tables: Sequence[str] = (),
    start: Literal["initial", "latest"] = "latest",
    snapshots: Mapping[str, str] | None = None,
    remember: timedelta | None = None,
) -> None:
    """Normalize CDC records from the allowed databases and tables and publish them as JSON envelopes.

    Malformed records are skipped. When ``start`` is 'initial', ``snapshots`` (Parquet paths keyed by table name)
    are first published as inserts; a restart does not republish them. Duplicates are dropped indefinitely, or
    only within the ``remember`` TTL if it is set.
    """
    job = runner.job("ingest-changes")

    def publish_batch(changes: DataFrame, commit: Commit) -> None:
        runner.broker.publish(
            to_records(changes, output, feed.encode_envelope()), commit
        )

    if start == "initial":
        if not snapshots:
            raise ValueError("an initial start needs snapshots")
        for table, path in snapshots.items():
            if not tables or table in tables:
                _publish_snapshot_once(job, databases[0], table, path, publish_batch)
    _process_changes(job, captured, remember, publish_batch, tables, databases)


def _publish_snapshot_once(
    job: Job, database: str, table: str, path: str, publish_batch: BatchHandler
) -> None:
    def publish_snapshot() -> str:
        commit = Commit(job.decide_once(f"snapshot-writer-{table}", unique_name))
        publish_batch(
            feed.snapshot_to_changes(job.spark.read.parquet(path), database, table),
            commit,
        )
        return "published"

    job.decide_once(f"snapshot-{table}", publish_snapshot)


def _read_rules(job: Job, source: str) -> DataFrame:
    rule_changes_df = job.stored(source, ROUTE_RULES)
    return decode(rule_changes_df, ROUTE_RULES) if is_topic(source) else rule_changes_df


def route_changes(
    runner: Runner,
    *,
    rules: str,
    changes: str = names.RAW_CHANGES,
    dimension_changes: str = names.DIMENSION_CHANGES,
    unrouted: str = names.UNROUTED_CHANGES,
    remember: timedelta | None = None,
) -> None:
    """Route each change to the fact topic or dimension specified by its rule. Rules are reloaded for every batch.

    Fact topics receive only the listed fields. Dimension changes are forwarded to the job that maintains the
    dimension store. Unroutable changes, including facts whose rule has an invalid topic name, go to the dead-letter
    topic ``unrouted`` with a reason. ``changes`` is a topic of envelopes or a table of CDC records.
    """
    job = runner.job("route-changes")

    def publish_batch(df: DataFrame, commit: Commit) -> None:
        routed_df = route(df, _read_rules(job, rules))
        runner.broker.publish(
            _to_routed_records(routed_df, dimension_changes, unrouted), commit
        )

    if is_topic(changes):
        records = job.in_order(changes).drop("headers")
        _process_deduplicated_records(
            job,
            records,
            remember,
            lambda df, commit: publish_batch(feed.decode_envelopes(df), commit),
        )
    else:
        _process_changes(job, changes, remember, publish_batch)


def _to_routed_records(
    routed_df: DataFrame, dimension_topic: str, unrouted_topic: str
) -> DataFrame:
    """Serialize facts as plain JSON payloads and all other changes as envelopes, with routing metadata in headers."""
    is_fact = (col("sink_type") == FACT_SINK) & col("sink_table").rlike(
        rf"^{TOPIC_NAME_PATTERN}\z"
    )
    is_dimension = col("sink_type") == DIMENSION_SINK
    return to_records(
        routed_df.withColumn(
            "after", when(col("reason").isNull(), col("data")).otherwise(col("after"))
        ),
        when(is_fact, col("sink_table"))
        .when(is_dimension, dimension_topic)
        .otherwise(unrouted_topic),
        when(is_fact, to_json("data")).otherwise(feed.encode_envelope()),
        reason=when(is_fact | is_dimension, None).otherwise(
            coalesce("reason", lit("bad_topic"))
        ),
        **{
            name: col(name)
            for name in ("table_name", "change_type", "sink_type", "sink_table")
        },
    )


def keep_dimensions(
    runner: Runner,
    *,
    rules: str,
    store: str,
    changes: str = names.DIMENSION_CHANGES,
    apply_deletes: bool = False,
) -> None:
    """Create the dimension tables defined by the rules and upsert routed changes into them.

    Deletes are ignored unless ``apply_deletes`` is set, so that late-arriving facts can still join to the row.
    """
    job = runner.job("keep-dimensions")
    dimension_store = DimensionStore(runner.location(store).make_folder())
    dimension_store.create_from_rules(_read_rules(job, rules))

    def upsert_batch(batch: MicroBatch) -> None:
        changes_df = batch["edits"]
        changed_tables = {
            row.sink_table
            for row in changes_df.select("sink_table").distinct().collect()
        }
        tables = dimension_store.tables()
        if changed_tables - tables.keys():
            dimension_store.create_from_rules(_read_rules(job, rules))
            tables = dimension_store.tables()
        run_in_parallel(
            runner.spark,
            lambda name: tables[name].upsert(
                changes_df.filter(col("sink_table") == name),
                batch.commit,
                apply_deletes,
            ),
            changed_tables & tables.keys(),
        )

    sink_table = col("headers")["sink_table"].alias("sink_table")
    job.each_batch(
        upsert_batch, edits=feed.decode_envelopes(job.in_order(changes), sink_table)
    )


def publish_changelog(
    runner: Runner,
    *,
    captured: str,
    output: str = names.CHANGELOG,
    table: str = "user_info",
    row_schema: str = USER_SCHEMA,
    remember: timedelta | None = None,
) -> None:
    """Publish one table's changes as a typed stream of additions and retractions."""
    job = runner.job(f"publish-changelog-{table}")
    schema = StructType.fromDDL(row_schema)

    def publish_batch(changes: DataFrame, commit: Commit) -> None:
        runner.broker.publish(
            to_json_records(feed.to_retract_stream(changes, schema), output), commit
        )

    _process_changes(job, captured, remember, publish_batch, [table])


def mirror_tables(
    runner: Runner, *, captured: str, mirror: str, tables: Sequence[str] = ()
) -> None:
    """Keep a mirror of the source tables in sync with the CDC feed, including deletes and fields set to null.

    The highest ``seq`` takes precedence for each row, so no deduplication state is needed.
    """
    job = runner.job("mirror-tables")
    records = (
        feed.captured_records(job.in_order(captured))
        if is_topic(captured)
        else job.files(captured, DB_CHANGES)
    )
    row_images_df = history.to_row_images(
        feed.normalize_changes(records.filter(feed.is_allowed_topic(tables=tables)))
    )
    table = Table(runner.location(mirror), history.latest_images).create(
        row_images_df.schema
    )
    job.write(row_images_df, table.append)


def read_mirror(mirror: Location) -> DataFrame:
    """Read the current, non-deleted rows as ``table_name``, ``row_id``, ``last_seq`` and the ``image`` map."""
    return Table(mirror, history.latest_images).read().filter(col("image").isNotNull())


def price_order_lines(
    runner: Runner,
    *,
    captured: str,
    store: str,
    skus: str | None = None,
    output: str = names.PRICED_LINES,
    remember: timedelta | None = None,
) -> None:
    """Enrich each new order line with the SKU name and price as of its position in the CDC feed.

    The job maintains its own copy of the SKU dimension in ``store``, seeded from the Parquet table ``skus``.
    The copy is updated only after a batch's lines are published, so a later change never affects an earlier line.
    """
    job = runner.job("price-order-lines")
    dimension_store = DimensionStore(runner.location(store))
    sku_dimension = dimension_store.create(
        TableDefinition(SKUS, DIMENSION_COLUMNS[SKUS])
    )
    if skus:
        sku_dimension.load(runner.spark.read.schema(DIM_SKU_INFO).parquet(skus))

    def price_batch(changes: DataFrame, commit: Commit) -> None:
        if sku_dimension.table.has(commit):
            return
        changes.persist()
        try:
            priced_lines_df = history.join_lines_with_sku_as_of(
                changes, stored_dimensions(dimension_store)
            )
            runner.broker.publish(to_json_records(priced_lines_df, output), commit)
            sku_dimension.upsert(history.get_sku_changes(changes), commit)
        finally:
            changes.unpersist()

    _process_changes(job, captured, remember, price_batch, ["order_detail", "sku_info"])
