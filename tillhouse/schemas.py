"""Explicit schemas for the warehouse's input tables and wide topics. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
TEXT_MAP = MapType(TEXT, TEXT)
MONEY = DecimalType(16, 2)
MONEY_SUM = DecimalType(26, 2)


def build_schema(*string_fields: str, **typed_fields: DataType) -> StructType:
    """Build a schema of nullable fields, with the string fields followed by the explicitly typed fields."""
    fields = dict.fromkeys(string_fields, TEXT) | typed_fields
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, *field_names: str) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([schema[name] for name in field_names])


# A topic record. ``seq`` is the arrival sequence number and ``timestamp`` is the arrival time;
# derived records inherit both from their source record.
RECORD = build_schema(seq=LONG, timestamp=TimestampType(), headers=TEXT_MAP, value=TEXT)

APP_LOG = build_schema(seq=LONG, received_at=TimestampType(), line=TEXT)

COMMON_FIELDS = ("ar", "ba", "ch", "is_new", "md", "os", "uid", "vc")
PAGE = build_schema("page_id", "last_page_id", "item", "item_type", during_time=LONG)
DISPLAYS = ArrayType(build_schema("item", "item_type"))
PAGE_LOG = build_schema(
    seq=LONG,
    mid=TEXT,
    common=build_schema(*COMMON_FIELDS),
    page=PAGE,
    displays=DISPLAYS,
    ts=LONG,
)

DB_CHANGES = build_schema(
    seq=LONG, captured_at=TimestampType(), topic=TEXT, payload=TEXT
)

ROUTE_RULES = build_schema(
    seq=LONG,
    rule_op=TEXT,
    source_table=TEXT,
    operate_type=TEXT,
    sink_type=TEXT,
    sink_table=TEXT,
    sink_columns=TEXT,
    sink_pk=TEXT,
    sink_extend=TEXT,
)

ORDER_INFO = build_schema(
    id=LONG,
    province_id=LONG,
    user_id=LONG,
    order_status=TEXT,
    total_amount=MONEY,
    activity_reduce_amount=MONEY,
    coupon_reduce_amount=MONEY,
    original_total_amount=MONEY,
    feight_fee=MONEY,
    expire_time=TEXT,
    create_time=TEXT,
    operate_time=TEXT,
    seq=LONG,
)

ORDER_DETAIL = build_schema(
    id=LONG,
    order_id=LONG,
    sku_id=LONG,
    sku_num=LONG,
    sku_name=TEXT,
    order_price=MONEY,
    split_total_amount=MONEY,
    split_activity_amount=MONEY,
    split_coupon_amount=MONEY,
    create_time=TEXT,
    seq=LONG,
)

PAYMENT_INFO = build_schema(
    id=LONG,
    order_id=LONG,
    user_id=LONG,
    total_amount=MONEY,
    subject=TEXT,
    payment_type=TEXT,
    create_time=TEXT,
    callback_time=TEXT,
    seq=LONG,
)

SKU_ACTIONS = build_schema(
    id=LONG,
    kind=TEXT,
    user_id=LONG,
    sku_id=LONG,
    order_id=LONG,
    sku_num=LONG,
    refund_amount=MONEY,
    appraise=TEXT,
    create_time=TEXT,
    seq=LONG,
)

# Order headers and lines with their ingestion timestamps.
HEADER_ARRIVALS = build_schema(
    seq=LONG, received_at=TimestampType(), order_id=LONG, total_amount=MONEY
)
LINE_ARRIVALS = build_schema(
    seq=LONG, received_at=TimestampType(), order_id=LONG, detail_id=LONG, sku_name=TEXT
)

DIM_USER_INFO = build_schema("id", "login_name", "user_level", "birthday", "gender")
DIM_SKU_INFO = build_schema(
    "id", "sku_name", "price", "spu_id", "tm_id", "category3_id"
)
DIM_BASE = build_schema("id", "dim", "name", "area_code", "iso_code", "iso_3166_2")
LEXICON = build_schema("word")

INPUT_TABLES = {
    "app_log": APP_LOG,
    "page_log": PAGE_LOG,
    "db_changes": DB_CHANGES,
    "route_rules": ROUTE_RULES,
    "order_info": ORDER_INFO,
    "order_detail": ORDER_DETAIL,
    "payment_info": PAYMENT_INFO,
    "sku_actions": SKU_ACTIONS,
    "header_arrivals": HEADER_ARRIVALS,
    "line_arrivals": LINE_ARRIVALS,
    "dim_user_info": DIM_USER_INFO,
    "dim_sku_info": DIM_SKU_INFO,
    "dim_base": DIM_BASE,
    "lexicon": LEXICON,
}

# Schema of the wide order topic: an order line denormalized with its header and dimension attributes.
ORDER_WIDE = build_schema(
    detail_id=LONG,
    order_id=LONG,
    sku_id=LONG,
    order_price=MONEY,
    sku_num=LONG,
    sku_name=TEXT,
    province_id=LONG,
    order_status=TEXT,
    user_id=LONG,
    total_amount=MONEY,
    activity_reduce_amount=MONEY,
    coupon_reduce_amount=MONEY,
    original_total_amount=MONEY,
    feight_fee=MONEY,
    split_feight_fee=MONEY,
    split_activity_amount=MONEY,
    split_coupon_amount=MONEY,
    split_total_amount=MONEY,
    expire_time=TEXT,
    create_time=TEXT,
    operate_time=TEXT,
    create_date=TEXT,
    create_hour=TEXT,
    province_name=TEXT,
    province_area_code=TEXT,
    province_iso_code=TEXT,
    province_3166_2_code=TEXT,
    user_age=IntegerType(),
    user_gender=TEXT,
    spu_id=LONG,
    tm_id=LONG,
    category3_id=LONG,
    spu_name=TEXT,
    tm_name=TEXT,
    category3_name=TEXT,
)

# A payment joined to one wide order line. The creation time is the only order time column retained.
PAYMENT_WIDE = build_schema(
    payment_id=LONG,
    subject=TEXT,
    payment_type=TEXT,
    payment_create_time=TEXT,
    callback_time=TEXT,
    **{
        (
            "order_create_time" if field.name == "create_time" else field.name
        ): field.dataType
        for field in ORDER_WIDE
        if field.name
        not in ("expire_time", "operate_time", "create_date", "create_hour")
    },
)
