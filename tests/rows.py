"""Factory helpers for input rows. All content is synthetic test data."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.schemas import INPUT_TABLES

# Times are offsets in seconds from 2024-03-01 12:00:00 in the shop's time zone.
NOON = datetime(2024, 3, 1, 12)
NOON_MS = 1_709_265_600_000
DAY = 86_400


def epoch_ms_at(seconds: float) -> int:
    return NOON_MS + round(seconds * 1000)


def timestamp_string_at(seconds: int) -> str:
    return str(NOON + timedelta(seconds=seconds))


def _datetime_at(seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_ms_at(seconds) / 1000, UTC)


def view(
    seq: int,
    at: float | None,
    previous_page: str | None = None,
    mid: str = "m",
    common=None,
    **page,
) -> dict:
    """Build a page view row. A view with no previous page is a session entry."""
    return {
        "seq": seq,
        "mid": mid,
        "ts": None if at is None else epoch_ms_at(at),
        "common": common or {},
        "page": {"last_page_id": previous_page, **page},
    }


def click(seq: int, at: float, sku: int | str, **kwargs) -> dict:
    return view(
        seq,
        at,
        "home",
        page_id="good_detail",
        item_type="sku_id",
        item=str(sku),
        **kwargs,
    )


def search(seq: int, at: float, phrase: str, **kwargs) -> dict:
    return view(seq, at, "search", item=phrase, **kwargs)


def raw_line(seq: int, line: str | Mapping, at: float = 0) -> dict:
    return {
        "seq": seq,
        "received_at": _datetime_at(at),
        "line": line if isinstance(line, str) else json.dumps(line),
    }


def header(order_id: int, at: int, amount: str = "100.00", **overrides) -> dict:
    return {
        "id": order_id,
        "seq": order_id,
        "create_time": timestamp_string_at(at),
        "total_amount": Decimal(amount),
        **overrides,
    }


def line(
    line_id: int, order_id: int | None, at: int, amount: str = "10.00", **overrides
) -> dict:
    fields = {
        "id": line_id,
        "seq": line_id,
        "order_id": order_id,
        "sku_id": 1,
        "sku_num": 1,
    }
    return {
        **fields,
        "create_time": timestamp_string_at(at),
        "split_total_amount": Decimal(amount),
        **overrides,
    }


def order_event(seq: int, order_id: int | None, at: float, **overrides) -> dict:
    return {
        "seq": seq,
        "received_at": _datetime_at(at),
        "order_id": order_id,
        **overrides,
    }


def payment(payment_id: int, order_id: int, at: int, **overrides) -> dict:
    return {
        "id": payment_id,
        "seq": payment_id,
        "order_id": order_id,
        "create_time": timestamp_string_at(at),
        **overrides,
    }


def action(action_id: int, kind: str, at: int, **overrides) -> dict:
    return {
        "id": action_id,
        "seq": action_id,
        "kind": kind,
        "sku_id": 1,
        "create_time": timestamp_string_at(at),
        **overrides,
    }


def cdc_record(
    seq: int, table: str, op: str, after=None, before=None, at: float = 0, **overrides
) -> dict:
    payload = json.dumps({"before": before, "after": after, "op": op})
    return {
        "seq": seq,
        "captured_at": _datetime_at(at),
        "topic": f"db.shop.{table}",
        "payload": payload,
        **overrides,
    }


def rule(
    seq: int,
    table: str,
    change_type: str,
    sink_type: str,
    sink: str | None,
    columns: str | None,
    **overrides,
) -> dict:
    key = {"seq": seq, "source_table": table, "operate_type": change_type}
    return {
        **key,
        "rule_op": "insert",
        "sink_type": sink_type,
        "sink_table": sink,
        "sink_columns": columns,
        **overrides,
    }


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the input table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def append_input_file(data_dir: Path, table_name: str, *rows: Mapping) -> str:
    """Append one Parquet file to an input table and return the table's path."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(arrow_table(table_name, rows), table_dir / ".draft")
    (table_dir / ".draft").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )
    return str(table_dir)
