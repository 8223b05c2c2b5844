"""A full outer join that emits unmatched rows immediately, retracts them on a match, and evicts idle orders.

Spark's stream-stream joins cannot emit retractions, so this join uses keyed state with a TTL per order. It runs on
arrival time, which a replay derives from the rows so that results do not depend on replay speed or batching. No row
is ever dropped. Python overhead is much higher per key than per row, so orders are hashed into shared buckets.

Orders that are hot keys when the job first starts are salted, with separate state per salt (``lane``): the larger
side is distributed across the salts, and the other is replicated to all. ``lanes`` salts all other orders as well.
"""

import sys
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    explode,
    from_json,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_millis,
    to_json,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructField, StructType

from tillhouse.functions.documents import decode
from tillhouse.functions.times import to_millis
from tillhouse.operators.orders import CREATED_MS_COLUMN, JoinSalting, with_created_ms
from tillhouse.operators.pairs import header_struct, line_struct
from tillhouse.operators.timeline import Timeline, running_max
from tillhouse.schemas import (
    HEADER_ARRIVALS,
    LINE_ARRIVALS,
    LONG,
    ORDER_DETAIL,
    ORDER_INFO,
)
from tillhouse.sources.folders import materialize
from tillhouse.sources.topics import is_topic, to_json_records
from tillhouse.streaming import names
from tillhouse.streaming.deliveries import get_rows_per_batch
from tillhouse.streaming.lanes import plan_lanes
from tillhouse.streaming.runner import Job, Mode, Runner, override_event_time

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TEN_SECONDS = timedelta(seconds=10)
_CHANGES_PER_FRAME = 10_000
# A timestamp in the year 2255, close to the maximum that pandas supports.
_NO_EXPIRY_MS = 9 * 10**12
_MIN_SEQ = -(2**63)

_ROWS_PER_BUCKET = 4_000
_MIN_BUCKETS = 64
# Outside a replay, a single micro-batch may contain an arbitrarily large backlog.
_UNBOUNDED_BATCH_BUCKETS = 1 << 16

# ``headers`` and ``lines`` are flattened across a bucket's orders, in the same sequence as ``orders``.
_BUCKET_STATE_SCHEMA = (
    "orders array<struct<id:long,last_seen:long,deadline:long,came:array<boolean>,header_ct:int,line_ct:int>>, "
    "headers array<string>, lines array<string>"
)


def pair_orders_eagerly(
    runner: Runner,
    *,
    headers: str = names.ORDER_INFO,
    lines: str = names.ORDER_DETAIL,
    output: str = names.ORDER_PAIR_CHANGES,
    forget_after: timedelta = _TEN_SECONDS,
    lanes: int = 1,
) -> None:
    """Publish the changelog of an eager full outer join of headers and lines whose ``seq`` comes from a shared feed.

    A row's arrival time is its processing time or, in a replay, the feed's maximum ``create_time`` up to and
    including that row. Ties are broken by ``seq``.
    """
    job = runner.job("pair-orders-eagerly", inputs_in_step=True)
    if runner.mode == Mode.REPLAY:
        stored_dfs = _read_stored_rows(job, headers, ORDER_INFO), _read_stored_rows(
            job, lines, ORDER_DETAIL
        )
        input_dfs = [
            job.replayed(df, col("ts"))
            for df in _with_running_max_timestamp(*stored_dfs, runner.max_clock_lead)
        ]
    else:
        live_dfs = job.rows(headers, ORDER_INFO), job.rows(lines, ORDER_DETAIL)
        input_dfs = [
            df.withColumn("ts", unix_millis(current_timestamp())) for df in live_dfs
        ]
    headers_df = input_dfs[0].select("id", "seq", "ts", header_struct())
    lines_df = input_dfs[1].select("order_id", "seq", "ts", line_struct())
    salting = plan_lanes(job, headers, lines, lanes, by_size=True)
    job.publish(
        to_json_records(
            _build_join_changelog(
                job, headers_df, lines_df, forget_after, ("seq", "is_line"), salting
            ),
            output,
        )
    )


def pair_arrivals_eagerly(
    runner: Runner,
    *,
    headers: str,
    lines: str,
    output: str = names.ORDER_PAIR_CHANGES,
    forget_after: timedelta = _TEN_SECONDS,
    lanes: int = 1,
) -> None:
    """Publish the changelog of an eager full outer join of two tables that record each row's arrival time."""
    job = runner.job("pair-arrivals-eagerly", inputs_in_step=True)
    received_ms = unix_millis("received_at")
    header = struct(col("seq").alias("header_seq"), "order_id", "total_amount")
    line = struct(
        col("seq").alias("line_seq"),
        col("order_id").alias("line_order_id"),
        "detail_id",
        "sku_name",
    )
    # A replay batch boundary may fall within a millisecond, so that millisecond's headers must sort before its lines.
    headers_df = job.rows(headers, HEADER_ARRIVALS, 2 * received_ms).select(
        "order_id", "seq", received_ms, header
    )
    lines_df = job.rows(lines, LINE_ARRIVALS, 2 * received_ms + 1).select(
        "order_id", "seq", received_ms, line
    )
    salting = plan_lanes(job, headers, lines, lanes, left_key="order_id", by_size=True)
    job.publish(
        to_json_records(
            _build_join_changelog(
                job, headers_df, lines_df, forget_after, ("is_line", "seq"), salting
            ),
            output,
        )
    )


def _read_stored_rows(job: Job, source: str, schema: StructType) -> DataFrame:
    df = job.stored(source, schema)
    return decode(df, schema) if is_topic(source) else df


def _with_running_max_timestamp(
    headers: DataFrame, lines: DataFrame, max_clock_lead: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Add ``ts`` to both sides: the running maximum of ``create_time`` across both, ordered by ``seq``.

    Invalid timestamps are ignored, as are those more than ``max_clock_lead`` in the future, which would stall ``ts``
    permanently. Rows that precede the first valid timestamp are backfilled with it.
    """
    valid_ts = when(
        col(CREATED_MS_COLUMN)
        <= time.time_ns() // 1_000_000 + to_millis(max_clock_lead),
        col(CREATED_MS_COLUMN),
    )
    common_cols = ("id", "seq", "create_time", lit(0).alias("feed"))
    combined_df = headers.select(*common_cols, lit(False).alias("is_line")).unionByName(
        lines.select(*common_cols, lit(True).alias("is_line"), "order_id"),
        allowMissingColumns=True,
    )
    # Timeline scans its input several times, and materializing is cheaper than re-parsing.
    combined_df = materialize(
        with_created_ms(combined_df)
        .withColumn("reading", valid_ts)
        .drop(CREATED_MS_COLUMN)
    )
    timeline = Timeline.of(
        combined_df, ["feed"], ["seq", "is_line", "reading"]
    ).with_earlier(reached=running_max(col("reading")))
    ts = greatest("reached", "reading").alias("ts")
    timestamped_df = materialize(
        timeline.rows.select("id", "order_id", "seq", "create_time", "is_line", ts)
    )
    timestamped_df = timestamped_df.withColumn(
        "ts", coalesce("ts", lit(timestamped_df.agg(F.min("ts")).first()[0] or 0))
    )
    return timestamped_df.where(~col("is_line")), timestamped_df.where("is_line")


def _with_session_ends(df: DataFrame, gap_ms: int) -> DataFrame:
    """Sessionize each order's rows and set ``run_end`` on each session's first row to the session's last timestamp.

    Sessions are computed per Arrow batch, without a shuffle, so they may overlap.
    """

    def mark_session_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            batch = batch.sort_by([("order_id", "ascending"), ("ts", "ascending")])
            order_ids, ts = batch["order_id"], batch["ts"]
            same_session = pc.and_(
                pc.equal(order_ids[1:], order_ids[:-1]),
                pc.less(pc.subtract(ts[1:], ts[:-1]), gap_ms),
            )
            boundaries = np.flatnonzero(
                ~same_session.fill_null(False).to_numpy(zero_copy_only=False)
            )
            end_indices = np.full(len(batch), -1)
            end_indices[np.r_[0, boundaries + 1]] = np.r_[boundaries, len(batch) - 1]
            yield batch.append_column(
                "run_end", ts.take(pa.array(end_indices, mask=end_indices < 0))
            )

    return df.mapInArrow(
        mark_session_ends, StructType([*df.schema, StructField("run_end", LONG)])
    )


def _assign_salts(df: DataFrame, lanes: JoinSalting, is_line: bool) -> DataFrame:
    """Add the salt column ``lane``, copying distributed-side session starts to other salts with an empty payload.

    Each salt can then tell when the order was idle and when each side first arrived, without receiving every row.
    """
    order_id = col("order_id")
    assigned_salt = col("own_lane")
    salt_count = when(
        order_id.isin(*lanes.hot_on_left, *lanes.hot_on_right), lanes.hot
    ).otherwise(lanes.usual)
    should_replicate = (col("deals_headers") != is_line) & col("run_end").isNotNull()
    target_salts = when(should_replicate, sequence(lit(0), salt_count - 1)).otherwise(
        array(assigned_salt)
    )
    return (
        lanes.assign(df, is_left=not is_line)
        .withColumnRenamed("lane", "own_lane")
        .withColumn("deals_headers", order_id.isin(*lanes.hot_on_left).eqNullSafe(True))
        .withColumn("lane", explode(target_salts))
        .withColumn(
            "shown", when(col("lane") == assigned_salt, col("shown")).otherwise("")
        )
        .withColumn("run_end", coalesce("run_end", "ts"))
        .drop("own_lane", "lane_ct")
    )


@dataclass
class _OrderState:
    """Per-salt join state for an order's current session. ``came`` and ``held`` are indexed as [headers, lines]."""

    last_seen: int
    deadline: int = 0
    came: list[bool] = field(default_factory=lambda: [False, False])
    held: list[list[str]] = field(default_factory=lambda: [[], []])

    def take(
        self, rows: Iterable[tuple], emit_unmatched: tuple[bool, bool], ttl_ms: int
    ) -> Iterator[tuple]:
        """Apply new rows to the order's state and yield the resulting changelog records."""
        for _, ts, *_, is_line, payload, session_end in rows:
            if ts - self.last_seen >= ttl_ms:
                self.came, self.held = [False, False], [[], []]
            self.last_seen = max(self.last_seen, session_end)
            matches, changes = self.held[not is_line], []
            if not self.came[is_line] and emit_unmatched[not is_line]:
                changes += [(False, None, other_side) for other_side in matches]
            self.came[is_line] = True
            if payload:
                self.held[is_line].append(payload)
                changes += [(True, payload, other_side) for other_side in matches]
                if not self.came[not is_line] and emit_unmatched[is_line]:
                    changes.append((True, payload, None))
            for is_add, this_side, other_side in changes:
                yield (
                    (ts, is_add, other_side, this_side)
                    if is_line
                    else (ts, is_add, this_side, other_side)
                )


def _serialize_bucket_state(
    orders: Mapping[int, _OrderState],
) -> tuple[list, list[str], list[str]]:
    """Serialize a bucket's order states to a tuple matching ``_BUCKET_STATE_SCHEMA``."""
    metadata = [
        (order_id, o.last_seen, o.deadline, o.came, *map(len, o.held))
        for order_id, o in orders.items()
    ]
    headers, lines = (
        [payload for order in orders.values() for payload in order.held[side]]
        for side in (0, 1)
    )
    return metadata, headers, lines


def _deserialize_bucket_state(
    metadata: Iterable[tuple], headers: Iterable[str], lines: Iterable[str]
) -> dict[int, _OrderState]:
    """Restore order states from the output of :func:`_serialize_bucket_state`."""
    headers, lines = iter(headers), iter(lines)
    return {
        order_id: _OrderState(
            last_seen,
            deadline,
            sides_seen,
            [list(islice(headers, header_count)), list(islice(lines, line_count))],
        )
        for order_id, last_seen, deadline, sides_seen, header_count, line_count in metadata
    }


def _get_bucket_count(job: Job) -> int:
    """Return the number of hash buckets. It is fixed across restarts because state is not redistributed."""
    replay_bucket_count = max(
        get_rows_per_batch(job.spark) // _ROWS_PER_BUCKET, _MIN_BUCKETS
    )
    bucket_count = (
        replay_bucket_count
        if job.runner.mode == Mode.REPLAY
        else _UNBOUNDED_BATCH_BUCKETS
    )
    return int(job.decide_once("buckets", lambda: str(bucket_count)))


def _build_join_changelog(
    job: Job,
    headers: DataFrame,
    lines: DataFrame,
    forget_after: timedelta,
    tiebreakers: Sequence[str],
    lanes: JoinSalting,
) -> DataFrame:
    """Build the changelog of inserts and retractions (``is_add``), timestamped by ``changed_at``.

    Each side's columns must be the order ID, ``seq``, the arrival time and a payload struct. Rows with the same
    arrival time are ordered by ``tiebreakers``, which lists ``seq`` and ``is_line`` in order of precedence.
    """
    ttl_ms = to_millis(forget_after)
    bucket_count = _get_bucket_count(job)
    is_replay = job.runner.mode == Mode.REPLAY
    is_salted = lanes.usual > 1 or lanes.hot_on_left or lanes.hot_on_right

    def prepare_join_input(input_df: DataFrame, is_line: bool) -> DataFrame:
        arrival_time = timestamp_millis(least("ts", lit(_NO_EXPIRY_MS - 1)))
        df = input_df.toDF("order_id", "seq", "ts", "shown").withColumn(
            "shown", to_json("shown")
        )
        df = (
            _with_session_ends(df, ttl_ms)
            if is_salted
            else df.withColumn("run_end", col("ts"))
        )
        watermarked_df = job.expiring(df, timedelta(0), by=arrival_time)
        columns = {
            "is_line": lit(is_line),
            # Rows with a null join key can go to any bucket. Tag them by side so they never match.
            "loner": when(
                col("order_id").isNull(), "line" if is_line else "header"
            ).otherwise(""),
            "bucket": pmod(xxhash64(coalesce("order_id", "seq")), lit(bucket_count)),
            # A single null would make pandas cast the whole column to float and lose precision.
            "order_id": coalesce("order_id", lit(0)),
            "seq": coalesce("seq", lit(_MIN_SEQ)),
        }
        # The watermark only triggers timeouts. A far-future event time ensures no row is dropped as late.
        return override_event_time(
            _assign_salts(watermarked_df, lanes, is_line).withColumns(columns),
            timestamp_millis(lit(_NO_EXPIRY_MS)),
        )

    def update_bucket_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        _, salt = key
        orders = _deserialize_bucket_state(*state.get) if state.exists else {}
        watermark = state.getCurrentWatermarkMs()
        rows = []
        for pdf in () if state.hasTimedOut else pdf_iter:
            group_keys = zip(
                *(pdf[name].tolist() for name in ("loner", "order_id", "deals_headers"))
            )
            rows += zip(
                group_keys,
                *(
                    pdf[name].tolist()
                    for name in ("ts", *tiebreakers, "is_line", "shown", "run_end")
                ),
            )
        rows.sort()

        def generate_changes() -> Iterator[tuple]:
            for (null_key_side, order_id, distribute_headers), group in groupby(
                rows, itemgetter(0)
            ):
                order_rows = list(group)
                order = _OrderState(last_seen=order_rows[0][1])
                if not null_key_side:
                    order = orders.setdefault(order_id, order)
                # On the replicated side, only salt 0 emits and retracts unmatched rows.
                yield from order.take(
                    order_rows,
                    (
                        salt == 0 or distribute_headers,
                        salt == 0 or not distribute_headers,
                    ),
                    ttl_ms,
                )
                order.deadline = max(order.last_seen + ttl_ms, watermark + 1)

        pending = generate_changes()
        while changes := list(islice(pending, _CHANGES_PER_FRAME)):
            yield pd.DataFrame(
                changes, columns=["changed_at", "is_add", "header", "line"]
            )

        active_orders = {
            order_id: order
            for order_id, order in orders.items()
            if order.deadline >= watermark
        }
        if is_replay and rows:
            # Replay batches are ordered, so idle orders can be evicted without waiting for the watermark.
            max_ts = max(map(itemgetter(1), rows))
            active_orders = {
                order_id: order
                for order_id, order in active_orders.items()
                if max_ts - order.last_seen < ttl_ms
            }
        if active_orders:
            state.update(_serialize_bucket_state(active_orders))
            state.setTimeoutTimestamp(
                min(order.deadline for order in active_orders.values())
            )
        else:
            state.remove()

    combined_df = prepare_join_input(headers, False).unionByName(
        prepare_join_input(lines, True)
    )
    changelog_df = combined_df.groupBy("bucket", "lane").applyInPandasWithState(
        update_bucket_state,
        "changed_at long, is_add boolean, header string, line string",
        _BUCKET_STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    payload_cols = {
        name: from_json(name, df.schema[-1].dataType)
        for name, df in (("header", headers), ("line", lines))
    }
    return changelog_df.withColumns(payload_cols).select(
        "changed_at", "is_add", "header.*", "line.*"
    )
