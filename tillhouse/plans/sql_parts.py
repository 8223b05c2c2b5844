"""DuckDB expressions and subqueries shared by the reference SQL queries.

They favor readability over scalability and share no logic with the Spark implementation.
"""

from pyspark.sql.types import StructType

from tillhouse.schemas import LONG, MONEY, TEXT


def whole(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '-?[0-9]{{1,18}}') THEN TRY_CAST({text} AS BIGINT) END)"


def money(text: str) -> str:
    pattern = r"-?[0-9]{1,14}(\.[0-9]{1,2})?"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS DECIMAL(16,2)) END)"


def to_epoch_ms(text: str) -> str:
    """Build SQL that parses a UTC+8 timestamp string to epoch milliseconds, or NULL if it is invalid."""
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return f"(CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} THEN epoch_ms({parsed}) - 28800000 END)"


def day(epoch_ms: str) -> str:
    return f"CAST(epoch_ms({epoch_ms} + 28800000) AS DATE)"


def format_timestamp(epoch_ms: str) -> str:
    return f"strftime(epoch_ms({epoch_ms} + 28800000), '%Y-%m-%d %H:%M:%S')"


def floor_to(epoch_ms: str, interval_ms: int) -> str:
    return (
        f"({epoch_ms} - (({epoch_ms} % {interval_ms}) + {interval_ms}) % {interval_ms})"
    )


def divide_half_up(dividend: str, divisor: str) -> str:
    """Build SQL that rounds a quotient to the nearest integer, with ties rounded away from zero."""
    return f"(sign({dividend}) * ((2 * abs({dividend}) + {divisor}) // nullif(2 * {divisor}, 0)))"


def count_sum(expr: str) -> str:
    return f"CAST(coalesce(sum({expr}), 0) AS BIGINT)"


def money_sum(expr: str) -> str:
    return f"CAST(coalesce(sum({expr}), 0) AS DECIMAL(26,2))"


def json_field(document: str, path: str) -> str:
    return f"json_extract_string({document}, '$.{path}')"


def typed_fields(schema: StructType, only_listed: bool = False) -> str:
    """Build a select list that extracts and casts a fact table's columns from the CDC after-image ``new``.

    If ``only_listed`` is set, columns outside the routing rule's allowlist (``listed``) are NULL.
    """
    parsers = {LONG: whole, MONEY: money, TEXT: str}

    def extract_field(name: str) -> str:
        return (
            f"if(list_contains(listed, '{name}'), {json_field('new', name)}, NULL)"
            if only_listed
            else json_field("new", name)
        )

    return ", ".join(
        f"{parsers[f.dataType](extract_field(f.name))} AS {f.name}"
        for f in schema
        if f.name != "seq"
    )


def shown(document: str, key_filter: str = "true") -> str:
    """Build SQL that formats a JSON object's non-null fields as sorted, pipe-delimited ``name=value`` pairs.

    ``key_filter`` is a SQL predicate on the field name ``k`` that selects the fields to include.
    """
    pairs = f"[k || '=' || json_extract_string({document}, k) FOR k IN list_sort(json_keys({document})) IF {key_filter}]"
    return f"coalesce(array_to_string({pairs}, '|'), '')"


def json_object_or_null(text: str) -> str:
    return f"(CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END)"


WINDOW_BOUNDS = f"{format_timestamp(floor_to('ts', 10000))} AS stt, {format_timestamp(floor_to('ts', 10000) + ' + 10000')} AS edt"

ALL_VIEWS = f"""(
    SELECT seq, mid, ts, {day('ts')} AS dt, common.*, page.*, displays,
           coalesce(page.last_page_id, '') = '' AS is_entry,
           CASE WHEN page.page_id = 'good_detail' AND page.item_type = 'sku_id' THEN {whole('page.item')} END AS clicked
    FROM page_log)"""

VIEWS = f"(SELECT * FROM {ALL_VIEWS} WHERE ts IS NOT NULL)"


def with_visit_flags(views_sql: str) -> str:
    """Build a subquery that adds the ``is_unique`` and ``is_bounce`` flags to page views."""
    return f"""(
        WITH v AS MATERIALIZED {views_sql}
        SELECT *, is_entry AND seq = min(seq) FILTER (is_entry) OVER (PARTITION BY mid, dt) AS is_unique,
               is_entry AND NOT EXISTS (
                   FROM v n WHERE n.mid = v.mid AND NOT n.is_entry AND n.ts < v.ts + 10000
                   AND (n.ts > v.ts OR n.ts = v.ts AND n.seq > v.seq)) AS is_bounce
        FROM v)"""


FLAGGED_VIEWS = with_visit_flags(VIEWS)

VISITOR_COUNTS = f"""count(*) FILTER (is_unique) AS uv_ct, count(*) AS pv_ct, count(*) FILTER (is_entry) AS sv_ct,
    count(*) FILTER (is_bounce) AS uj_ct, {count_sum('during_time')} AS dur_sum"""

LOG_LINES = f"""(
    SELECT *, CASE WHEN doc IS NULL THEN 'not_object'
                   WHEN json_type(doc, '$.common') IS DISTINCT FROM 'OBJECT' THEN 'no_common'
                   WHEN coalesce(mid, '') = '' THEN 'no_mid' WHEN ts IS NULL THEN 'bad_ts' END AS reason
    FROM (SELECT *, {json_field('doc', 'common.mid')} AS mid, {whole(json_field('doc', 'ts'))} AS ts,
                 {json_field('doc', 'common.is_new')} AS claimed
          FROM (SELECT *, {json_object_or_null('line')} AS doc FROM app_log)))"""

VALID_LOG_LINES = f"""(
    SELECT *, coalesce({json_field('doc', 'start')}, '') <> '' AS is_start,
           CASE WHEN claimed = '1' AND seq > min(seq) OVER (PARTITION BY mid, claimed) THEN '0'
                ELSE claimed END AS is_new
    FROM {LOG_LINES} WHERE reason IS NULL)"""

CDC_RECORDS = rf"""(
    SELECT *, regexp_full_match(topic, '[^.]+\.shop\.[^.]+') AS from_shop, split_part(topic, '.', 3) AS table_name,
           CASE {json_field('doc', 'op')} WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete'
                WHEN 'r' THEN 'read' END AS change_type,
           {json_object_or_null("json_extract(doc, '$.before')")} AS old, {json_object_or_null("json_extract(doc, '$.after')")} AS new
    FROM (SELECT DISTINCT *, {json_object_or_null('payload')} AS doc FROM db_changes))"""

CHANGES = f"(SELECT * FROM {CDC_RECORDS} WHERE from_shop AND change_type IS NOT NULL)"

RULES = "(SELECT * FROM route_rules WHERE rule_op IS DISTINCT FROM 'delete')"

CHANGES_WITH_RULES = f"""(
    SELECT c.*, r.seq AS rule_seq, r.sink_type, r.sink_table, string_split(r.sink_columns, ',') AS listed
    FROM {CDC_RECORDS} c ASOF LEFT JOIN {RULES} r
    ON r.source_table = c.table_name AND r.operate_type = c.change_type AND c.seq > r.seq)"""

ROUTED_CHANGES = f"(SELECT * FROM {CHANGES_WITH_RULES} WHERE from_shop AND sink_type IN ('kafka', 'hbase'))"

ORDERS = f"(SELECT *, {to_epoch_ms('create_time')} AS ts FROM order_info)"
DETAILS = f"(SELECT *, {to_epoch_ms('create_time')} AS ts FROM order_detail)"
PAYMENTS = f"(SELECT *, {to_epoch_ms('create_time')} AS ts FROM payment_info)"
ACTIONS = f"(SELECT *, {to_epoch_ms('create_time')} AS ts FROM sku_actions)"

LINES = f"""(
    SELECT d.id AS detail_id, d.* EXCLUDE (id, create_time, ts, seq), o.* EXCLUDE (id, seq), {day('o.ts')} AS dt
    FROM {ORDERS} o JOIN {DETAILS} d ON o.id = d.order_id AND abs(o.ts - d.ts) <= 5000)"""

DISTINCT_LINES = f"(SELECT DISTINCT * FROM {LINES})"

USERS = """(
    SELECT *, CASE WHEN TRY_CAST(birthday AS DATE)::VARCHAR = birthday THEN TRY_CAST(birthday AS DATE) END AS born
    FROM dim_user_info)"""

PRODUCTS = f"""(
    SELECT s.*, p.name AS spu_name, t.name AS tm_name, c.name AS category3_name
    FROM (SELECT id AS sku_key, sku_name, {money('price')} AS sku_price, {whole('spu_id')} AS spu_id,
                 {whole('tm_id')} AS tm_id, {whole('category3_id')} AS category3_id FROM dim_sku_info) s
    LEFT JOIN dim_base p ON p.dim = 'spu' AND p.id = s.spu_id::VARCHAR
    LEFT JOIN dim_base t ON t.dim = 'trademark' AND t.id = s.tm_id::VARCHAR
    LEFT JOIN dim_base c ON c.dim = 'category3' AND c.id = s.category3_id::VARCHAR)"""

PRODUCT_JOIN = f"LEFT JOIN {PRODUCTS} product ON sku_key = sku_id::VARCHAR"

PROVINCE_JOIN = """LEFT JOIN (
    SELECT id AS province_key, name AS province_name, area_code AS province_area_code, iso_code AS province_iso_code,
           iso_3166_2 AS province_3166_2_code
    FROM dim_base WHERE dim = 'province') province ON province_key = province_id::VARCHAR"""

TRADE_MEASURES = f"""(FROM (
    SELECT kind AS source, sku_id, ts, if(kind = 'refund', order_id, NULL) AS order_id, NULL::BIGINT AS sku_num,
           if(kind = 'refund', refund_amount, NULL) AS amount,
           kind = 'comment' AND appraise IS NOT DISTINCT FROM '1201' AS good
    FROM {ACTIONS} WHERE kind IN ('favor', 'cart', 'refund', 'comment')
    UNION ALL SELECT 'order', sku_id, ts, order_id, sku_num, total_amount, false FROM {LINES}
    UNION ALL SELECT 'payment', sku_id, p.ts, l.order_id, NULL, split_total_amount, false
    FROM {LINES} l JOIN {PAYMENTS} p ON p.order_id = l.order_id AND p.ts - l.ts BETWEEN 0 AND 900000
    ) WHERE sku_id IS NOT NULL AND ts IS NOT NULL)"""

PRODUCT_MEASURES = f"""(FROM (
    FROM {TRADE_MEASURES}
    UNION ALL SELECT 'click', clicked, ts, NULL, NULL, NULL, false FROM {VIEWS}
    UNION ALL SELECT 'display', {whole('shown.item')}, ts, NULL, NULL, NULL, false
    FROM (SELECT ts, unnest(displays) AS shown FROM {VIEWS}) WHERE shown.item_type = 'sku_id'
    ) WHERE sku_id IS NOT NULL)"""

SEARCHES = f"(SELECT *, item AS text FROM {ALL_VIEWS} WHERE last_page_id = 'search' AND item IS NOT NULL)"


def segment_texts(source_sql: str) -> str:
    """Build a subquery that tokenizes each distinct ``text`` using forward maximum matching.

    Each row holds the position (``step``), the token (``piece``) and whether it matched the lexicon (``known``).
    """
    return f"""(
        WITH RECURSIVE cut(text, step, rest, piece, known) AS (
            SELECT DISTINCT text, 0, text, '', false FROM {source_sql}
            UNION ALL
            SELECT text, step + 1, rest[length(next_piece) + 1:], next_piece, longest IS NOT NULL
            FROM (SELECT *, coalesce(longest, regexp_extract(rest, '(?s)^([A-Za-z0-9]+|.)')) AS next_piece
                  FROM (SELECT text, step, rest, max(word) AS longest
                        FROM cut LEFT JOIN (FROM lexicon WHERE regexp_full_match(word, '[一-鿿]+'))
                        ON word[1] = rest[1] AND starts_with(rest, word)
                        WHERE rest <> '' GROUP BY ALL)))
        FROM cut)"""


def words(source_sql: str) -> str:
    """Build a subquery that explodes each row's ``text`` into one row per ``word``, with its position ``pos``."""
    return f"""(
        FROM {source_sql} JOIN (
            SELECT text, CAST(row_number() OVER (PARTITION BY text ORDER BY step) AS INT) AS pos, lower(piece) AS word
            FROM {segment_texts(source_sql)} WHERE regexp_matches(piece, '^[A-Za-z0-9一-鿿]')) USING (text))"""


def top_n_per_group(
    source_sql: str, partition_by: str, order_by: str, limit: int
) -> str:
    """Build a subquery that selects the top ``limit`` rows per group, with their rank in ``rank_no``."""
    return f"""(
        SELECT *, CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INT) AS rank_no
        FROM ({source_sql}) QUALIFY rank_no <= {limit})"""
