"""Edge-case rows for the warehouse input tables.

All rows are synthetic test data, and much of the JSON is intentionally malformed.
"""

import os
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import (
    DAY,
    NOON_MS,
    order_event,
    arrow_table,
    cdc_record,
    click,
    header,
    line,
    payment,
    raw_line,
    rule,
    search,
    view,
)
from tillhouse.schemas import INPUT_TABLES

_EPOCH = -NOON_MS // 1000
_MIDNIGHT = DAY // 2


def _page_log() -> list[dict]:
    displays = [
        {"item": "7", "item_type": "sku_id"},
        None,
        {"item": " 7", "item_type": "sku_id"},
        {"item": "7"},
    ]
    return [
        *[view(1, _EPOCH - 25, mid="reset"), view(2, _EPOCH - 16, "home", "reset")],
        *[
            view(3, _EPOCH - 0.001, mid="reset"),
            view(4, _EPOCH, mid="reset"),
            click(5, _EPOCH - DAY, 7, mid="reset"),
        ],
        *[view(10, 0, mid="slow"), view(11, 10, "home", "slow")],
        *[view(12, 20, mid="slow"), view(13, 29.999, "home", "slow")],
        *[
            view(20, 0, "home", "tied"),
            view(21, 0, mid="tied"),
            view(22, 40, "", "tied"),
            view(23, 40, "home", "tied"),
        ],
        *[
            view(30, _MIDNIGHT - 1, mid="night", during_time=-5),
            view(31, _MIDNIGHT + 1, "home", "night"),
        ],
        *[
            view(40 + i, 100, "home" if i % 7 == 3 else None, "stuck", {"is_new": "1"})
            for i in range(120)
        ],
        *[
            view(200, 5, mid="") | {"displays": displays},
            click(201, 6, "007", mid=""),
            click(202, 7, "1,6", mid=""),
        ],
        *[view(210, 9) | {"common": None}, view(211, 9)],
        *[view(212, 9) | {"displays": []}, view(213, 9) | {"page": None}],
        *[
            view(220, None, common={"is_new": "1"}),
            view(221, None, common={"is_new": "1"}),
        ],
        *[
            search(
                230, -1800, "TV tv\n4k Élvé ＸＬ 😀红色手机壳手机", common={"uid": "5"}
            ),
            search(231, 1, ""),
        ],
        search(232, 2, "红色手机壳们" * 20),
    ]


def _app_log() -> list[dict]:
    view_template = (
        '{"common":{"mid":"odd","is_new":1},"page":{"page_id":"home"},"ts":%s}'
    )
    search_template = (
        '{"common":{"mid":"odd"},"page":{"last_page_id":"search","item":%s},"ts":-5}'
    )
    lines = [
        *["", " ", "{x", "[1]", '"text"', "{}", "two\nlines\r\n"],
        *['{"common":3,"ts":1}', '{"common":{"mid":""},"ts":1}'],
        *[view_template % NOON_MS + suffix for suffix in (" junk", "{}", ",1", "]")],
        *[
            view_template % ts
            for ts in ("null", "1.0", '"+1"', '"1 "', "1234567890123456789")
        ],
        '{"common":{"mid":"odd","is\\u005fnew":"\\u0031"},"start":{},"displays":[{"item":1}],"ts":"0"}',
        *[view_template % -1, f"\n {view_template % NOON_MS}\t"],
        '{"common":{"mid":7},"start":"","page":"none","displays":[3,{"item":9,"pos":"top"}],"ts":5,"x":{"start":1}}',
        '{"common":{"mid":"odd","uid":"u"},"page":{"during_time":"1.5"},"displays":{},"err":{"code":"7"},"ts":5}',
        '{"common":{"mid":"odd","vc":""},"start":{"load_ms":"-3"},"err":{},"ts":-5}',
        '{"common":{"mid":"odd","vc":2},"start":"{\\"load_ms\\":1}","err":"{}","ts":-5}',
        *[
            search_template % item
            for item in (
                '"\\u0054V tv"',
                "42",
                "true",
                '{"q":"tv"}',
                '["tv"]',
                '"[tv]"',
                "null",
            )
        ],
    ]
    return [
        raw_line(seq, text, at=_MIDNIGHT - 5 + seq) for seq, text in enumerate(lines)
    ]


def _db_changes() -> list[dict]:
    order = {
        "id": "3",
        "total_amount": "1.005",
        "order_status": "1001",
        "create_time": "1970-01-01 00:00:00",
    }
    order_line = {
        "id": 4,
        "order_id": 3,
        "sku_id": 900,
        "create_time": "1970-01-01 00:00:05",
    }
    bootstrap_payload = (
        '{"table":"sku_info","type":"bootstrap-insert","data":{"id":1,"price":null}}'
    )
    changes = [
        ("sku_info", "c", {"id": 900, "sku_name": 'it\'s "new"', "price": "1.50"}),
        ("order_detail", "c", order_line),
        ("sku_info", "u", {"id": "900", "sku_name": None, "price": "n/a"}),
        ("order_detail", "c", order_line | {"id": 5}),
        ("sku_info", "d", None, {"id": 900}),
        ("sku_info", "d", None, {"id": 900}),
        ("sku_info", "r", {"id": 900, "tm_id": ""}),
        *[("sku_info", "u", {"id": 901, "price": str(i // 3)}) for i in range(90)],
        ("sku_info", "u", {"sku_name": "no id"}),
        ("user_info", "u", {"id": 1, "gender": "", "birthday": None}, "no object"),
        ("user_info", "C", {"id": 1}),
        ("order_info", "c", order),
        *[
            ("order_info", "u", order | {"order_status": str(1001 + i // 4 % 3)})
            for i in range(70)
        ],
        *[
            ("odd", "c", {"k": 1, " a b": "x", "K": "y", "other": "z"}),
            ("nameless", "c", {"id": 1}),
        ],
        *[("nameless", "u", {"id": 1}), ("keyless", "c", {"id": 1, "a": 2})],
    ]
    records = [cdc_record(100 + i, *change, at=i) for i, change in enumerate(changes)]
    nonstandard_records = [
        cdc_record(90, "sku_info", "c", {"id": 1}, topic="a.shop.b.c"),
        cdc_record(91, "sku_info", "c", {"id": 1}, topic="db.Shop.sku_info"),
        cdc_record(92, "sku_info", "c", payload="[]"),
        cdc_record(93, "sku_info", "c", topic="reload", payload=bootstrap_payload),
    ]
    return records + records[:3] * 2 + nonstandard_records


def edge_case_rows() -> dict[str, list[dict]]:
    max_amount = "99999999999999.99"
    return {
        "page_log": _page_log(),
        "app_log": _app_log(),
        "db_changes": _db_changes(),
        "route_rules": [
            rule(
                50,
                "odd",
                "insert",
                "hbase",
                "../odd table",
                "k, a b,,k,K",
                sink_pk="k",
                rule_op=None,
            ),
            rule(51, "nameless", "insert", "kafka", None, None),
            rule(52, "nameless", "update", "hbase", None, "id"),
            rule(53, "keyless", "insert", "hbase", "dim_keyless", "a"),
        ],
        "order_info": [
            *[header(1, 0, max_amount, user_id=5, province_id=999)] * 3,
            *[
                header(2, _EPOCH),
                header(3, _EPOCH - DAY, user_id=-1),
                header(4, _MIDNIGHT - 1, "-5.00", user_id=-2),
            ],
            *[
                header(5, 0, create_time="2024-02-30 10:00:00"),
                header(6, 0, create_time="2024-3-1 12:00:00"),
            ],
            *[header(7, 5000)] * 2,
            *[header(8, 6000)] * 6,
            header(9, 7000),
        ],
        "order_detail": [
            *[
                line(20 + offset, 1, offset, max_amount, sku_id=-1)
                for offset in (-11, -10, -6, -5, 0, 5, 6, 10, 11)
            ]
            * 2,
            *[
                line(40, 2, _EPOCH),
                line(41, 3, _EPOCH - DAY + 5),
                line(42, 4, _MIDNIGHT + 1),
                line(43, 5, 0),
            ],
            *[
                line(50, 8, 6001),
                line(51, 8, 6050),
                *[line(52 + i, 9, 7050) for i in range(5)],
            ],
            *[
                line(44, None, 0),
                line(45, 1, 0, sku_id=None),
                line(46, 1, 0, create_time="2024-03-01 12:00:00\n"),
            ],
        ],
        "payment_info": [
            *[payment(i, 1, offset) for i, offset in enumerate((-1, 0, 0, 900, 901))]
            * 2,
            *[
                payment(10, 2, _EPOCH + 900),
                payment(11, 3, _EPOCH - DAY + 901),
                payment(12, 3, _EPOCH - DAY - 1),
            ],
            payment(13, 4, _MIDNIGHT + 899),
        ],
        "sku_actions": [
            {
                "id": -1,
                "seq": 1,
                "kind": "refund",
                "sku_id": 1,
                "create_time": "1969-12-31 23:59:59",
            },
            {
                "id": -1,
                "seq": 2,
                "kind": "order",
                "sku_id": 1,
                "create_time": "2024-03-01 12:00:00",
            },
            {
                "id": -1,
                "seq": 3,
                "kind": "cart",
                "sku_id": -1,
                "user_id": 5,
                "create_time": "2024-02-29 12:00:00",
            },
            {
                "id": -1,
                "seq": 3,
                "kind": "favor",
                "sku_id": -1,
                "user_id": 5,
                "create_time": "2024-03-01 12:00:00",
            },
            {
                "id": -2,
                "seq": 4,
                "kind": "refund",
                "order_id": 7,
                "refund_amount": Decimal("0.01"),
            },
        ],
        "header_arrivals": [
            order_event(1, 1, 0),
            order_event(2, 1, 0),
            order_event(3, None, 0),
            order_event(4, 2, _EPOCH - 5),
        ],
        "line_arrivals": [
            *[
                order_event(seq, 1, at, detail_id=seq)
                for seq, at in enumerate((0, 9.999, 19.999))
            ],
            *[
                order_event(3, None, 0, detail_id=3),
                order_event(4, 2, _EPOCH - 6, detail_id=4),
            ],
        ],
        "dim_user_info": [
            {"id": "-1", "birthday": "2025-03-07"},
            {"id": "-2", "birthday": "2000-2-3"},
            {"id": "05"},
        ],
        "dim_sku_info": [
            {
                "id": "-1",
                "sku_name": "红色 TV",
                "price": "1e2",
                "tm_id": "01",
                "spu_id": "x",
            },
            {"id": "01"},
        ],
        "dim_base": [],
        "lexicon": [
            {"word": word} for word in ("红色", "手机", "手机", "手机壳", "壳们 ", "")
        ],
    }


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the input tables, prepending the edge-case rows."""
    for name, rows in edge_case_rows().items():
        source_rows = pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        pq.write_table(
            arrow_table(name, rows + source_rows), target_dir / f"{name}.parquet"
        )


def write_multi_file_tables(source_dir: Path, target_dir: Path, parts: int) -> None:
    """Copy each input table to a directory of part files in arrival order, with out-of-order modification times."""
    for name in INPUT_TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        table = table.sort_by("seq") if "seq" in table.column_names else table
        rows_per_file = -(-table.num_rows // parts)
        (target_dir / f"{name}.parquet").mkdir()
        for part in range(parts):
            path = target_dir / f"{name}.parquet" / f"{part}.parquet"
            pq.write_table(table.slice(part * rows_per_file, rows_per_file), path)
            os.utime(path, (NOON_MS / 1000 + (5 * part + 3) % parts,) * 2)
