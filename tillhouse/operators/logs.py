"""Validate the raw clickstream log and split it into app starts, page views and displays.

Inputs are topic records whose ``value`` is one raw log line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    create_map,
    get,
    lit,
    map_concat,
    map_filter,
    posexplode,
    struct,
    to_json,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    unix_millis,
    when,
)

from tillhouse.functions.documents import (
    unescape_numbers,
    escape_numbers,
    cast_from_string,
    with_json_object,
    with_column_evaluated_once,
)
from tillhouse.functions.numbers import whole_number
from tillhouse.functions.times import format_datetime, local_day
from tillhouse.schemas import (
    COMMON_FIELDS,
    DISPLAYS,
    LONG,
    PAGE,
    PAGE_LOG,
    build_schema,
)

_EVENT_SCHEMA = build_schema(
    "mid",
    "start",
    common=build_schema("mid", *COMMON_FIELDS),
    page=PAGE,
    displays=DISPLAYS,
    err=build_schema(code=LONG),
    ts=LONG,
)
_JSON_OBJECT_TYPE = "map<string,variant>"


def log_records(app_log: DataFrame) -> DataFrame:
    """Convert the log collector's table to topic records."""
    return app_log.select(
        "seq", col("received_at").alias("timestamp"), col("line").alias("value")
    )


def _with_event(records: DataFrame) -> DataFrame:
    events = with_json_object(records, "event", col("value"), _EVENT_SCHEMA)
    return events.withColumn("ts", whole_number(col("event.ts")))


def parse_log(records: DataFrame) -> DataFrame:
    """Parse each line's known fields into ``event``, and add ``ts`` and a rejection ``reason`` (null if valid)."""
    reason = (
        when(col("event").isNull(), "not_object")
        .when(col("event.common").isNull(), "no_common")
        .when(coalesce("event.common.mid", lit("")) == "", "no_mid")
        .when(col("ts").isNull(), "bad_ts")
    )
    return _with_event(records).withColumn("reason", reason)


def get_quarantined_lines(records: DataFrame) -> DataFrame:
    """Return invalid lines verbatim, with their arrival day and rejection reason."""
    invalid_lines = parse_log(records).filter(col("reason").isNotNull())
    return invalid_lines.select(
        "seq", arrival_day().alias("dt"), "reason", col("value").alias("line")
    )


def arrival_day() -> Column:
    """Return a record's ingestion date in the shop's time zone, regardless of its event time."""
    return local_day(unix_millis("timestamp"))


def get_new_visitor_candidates(records: DataFrame) -> DataFrame:
    """Return the ``mid`` and ``seq`` of valid lines flagged as coming from a new device."""
    # Prefilter to avoid parsing most lines: the flag either appears literally or uses a Unicode escape.
    lines = parse_log(records.filter(col("value").rlike(r'"is_new"\s*:\s*"?1|\\u')))
    candidates = lines.filter(
        col("reason").isNull() & (col("event.common.is_new") == "1")
    )
    return candidates.select("event.common.mid", "seq")


def _classify_lines(records: DataFrame, confirmed_new_visits: DataFrame) -> DataFrame:
    """Parse lines, add their ``kind``, and reset ``is_new`` unless their ``seq`` is in ``confirmed_new_visits``."""
    lines = parse_log(
        records.join(
            confirmed_new_visits.select("seq", lit(True).alias("upheld")), "seq", "left"
        )
    )
    is_valid = col("reason").isNull()
    needs_reset = (
        is_valid & (col("event.common.is_new") == "1") & col("upheld").isNull()
    )
    is_start = coalesce("event.start", lit("")) != ""
    return lines.withColumns(
        {
            "refuted": needs_reset,
            "is_new": when(needs_reset, "0").otherwise(col("event.common.is_new")),
            "kind": when(~is_valid, "dirty").when(is_start, "start").otherwise("page"),
        }
    )


def split_log(records: DataFrame, confirmed_new_visits: DataFrame) -> DataFrame:
    """Split raw lines into rows of ``log_type`` 'start', 'page', 'display' or 'dirty', with JSON in ``value``.

    A line keeps its new-visitor flag only if its ``seq`` is in ``confirmed_new_visits``. Only lines whose
    flag is reset are rewritten. Number formatting and unknown fields are always preserved.
    """
    needs_reset = col("refuted")
    document = when(
        needs_reset | (array_size("event.displays") > 0),
        try_parse_json(escape_numbers(col("value"))),
    )
    lines = with_column_evaluated_once(
        _classify_lines(records, confirmed_new_visits), "document", document
    )

    line = when(needs_reset, _mark_returning_visitor(col("document"))).otherwise(
        col("value")
    )
    displays = coalesce(when(col("kind") == "page", _displays_to_json()), array())
    exploded = lines.select(
        "seq",
        "timestamp",
        "kind",
        "reason",
        posexplode(concat(array(line), displays)).alias("pos", "value"),
    )
    log_type = when(col("pos") > 0, "display").otherwise(col("kind"))
    return exploded.select(
        "seq", "timestamp", log_type.alias("log_type"), "reason", "value"
    )


def extract_page_views(records: DataFrame) -> DataFrame:
    """Extract cleaned page views from a stored raw log, in the ``schemas.PAGE_LOG`` schema."""
    confirmed_new_visits = (
        get_new_visitor_candidates(records)
        .groupBy("mid")
        .agg(F.min("seq").alias("seq"))
    )
    pages = _classify_lines(records, confirmed_new_visits).filter(col("kind") == "page")
    corrected = pages.withColumn(
        "event", col("event").withField("common.is_new", col("is_new"))
    )
    return _events_to_views(corrected).drop("value")


def _with_fields(fields: Column, **values: Column) -> Column:
    """Add or overwrite fields in a JSON object represented as a map of variants."""
    unchanged = map_filter(
        coalesce(fields, create_map().cast(_JSON_OBJECT_TYPE)),
        lambda name, _: ~name.isin(*values),
    )
    pairs = [
        part
        for name, value in values.items()
        for part in (lit(name), value.cast("variant"))
    ]
    return map_concat(unchanged, create_map(*pairs))


def _mark_returning_visitor(document: Column) -> Column:
    common = _with_fields(
        try_variant_get(document, "$.common", _JSON_OBJECT_TYPE), is_new=lit("0")
    )
    return _to_json(
        _with_fields(
            try_variant_get(document, "$", _JSON_OBJECT_TYPE),
            common=to_variant_object(common),
        )
    )


def _to_json(fields: Column) -> Column:
    return unescape_numbers(to_json(fields))


def _displays_to_json() -> Column:
    """Serialize each element of ``displays`` to JSON, adding its position and page view context."""
    return transform(
        try_variant_get("document", "$.displays", f"array<{_JSON_OBJECT_TYPE}>"),
        lambda display, index: _to_json(
            _with_fields(
                display,
                pos=index + 1,
                page_id=col("event.page.page_id"),
                mid=col("event.common.mid"),
                is_new=col("is_new"),
                ts=col("ts"),
            )
        ),
    )


def decode_views(records: DataFrame) -> DataFrame:
    """Parse JSON page views into the ``schemas.PAGE_LOG`` columns, keeping the original ``value``.

    The records may have been serialized from typed rows, so unlike in the raw log, ``ts`` can be any 64-bit integer.
    """
    return _events_to_views(
        _with_event(records).withColumn("ts", whole_number(col("event.ts"), digits=19))
    )


def _events_to_views(events: DataFrame) -> DataFrame:
    common = col("event.common")
    return events.select(
        "seq",
        coalesce(common["mid"], col("event.mid")).alias("mid"),
        common.dropFields("mid").alias("common"),
        cast_from_string(col("event.page"), PAGE).alias("page"),
        "event.displays",
        "ts",
        "value",
    )


def view_to_json() -> Column:
    """Serialize a typed page view to JSON, excluding ``seq``. Outputs match if and only if the views are equal."""
    return to_json(struct(*[name for name in PAGE_LOG.names if name != "seq"]))


def page_table(records: DataFrame) -> DataFrame:
    """Flatten log lines that have a page and an event time into a typed table for ad hoc SQL."""
    pages = _with_event(records).filter(
        col("event.page").isNotNull() & col("ts").isNotNull()
    )
    return pages.select(
        "seq",
        "ts",
        format_datetime(col("ts")).alias("rowtime"),
        "event.common.mid",
        whole_number(col("event.common.uid")).alias("uid"),
        "event.page.page_id",
        "event.page.last_page_id",
        "event.page.item",
        whole_number(col("event.page.during_time")).alias("during_time"),
        coalesce(array_size("event.displays"), lit(0)).alias("display_ct"),
        whole_number(get("event.displays", 0)["item"]).alias("first_display_item"),
        whole_number(col("event.err.code")).alias("err_code"),
    )
