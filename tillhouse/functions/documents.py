"""JSON parsing with strict syntax validation and permissive field types.

A document must be exactly one complete JSON object, or it parses to null. Scalars are read as strings, so ``7`` and
``"7"`` are equivalent. A field whose structure does not match the schema is null without affecting other fields.

``from_json`` is fast, but reformats unquoted decimals and nulls an entire array if one element is mismatched. The
single-pass fast path is used only when neither can happen. Otherwise, decimals are quoted and the document is
parsed one nesting level at a time.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    transform_keys,
    transform_values,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StructField,
    StructType,
)

from tillhouse.functions.numbers import amount, whole_number
from tillhouse.schemas import LONG, MONEY, TEXT, TEXT_MAP, build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Parsers preserve the original formatting only for integers of up to 18 digits, excluding -0.
_PLAIN_NUMBER = r"(?!-0)-?[0-9]{1,18}+(?![0-9.eE])"
_ONLY_PLAIN_NUMBERS = r"^(?>[^:]*:(?!\s*(?:-0|-?[0-9]++[.eE])))*+[^:]*\z"
_UP_TO_OTHER_NUMBER = rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|{_PLAIN_NUMBER})*+)'
_NUMBER = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,}\]])"

# Temporarily tags strings within an expression. Randomly generated to avoid collisions with document content.
_SENTINEL = f"m{uuid4().hex}"


def with_json_object(
    df: DataFrame, col_name: str, json_str: Column, schema: StructType
) -> DataFrame:
    """Parse a JSON object into a new struct column, reading every scalar in ``schema`` as a string.

    The column is null if the input is not a valid JSON object. An object or array in a scalar field is returned
    as a JSON string. For duplicate keys, the last value is kept.
    """
    string_schema = _to_string_schema(schema)
    checksum = xxhash64(json_str)
    fast_path_schema = build_schema(
        "fault",
        pair=ArrayType(StructType([*string_schema, StructField("_seal", LONG)])),
    )
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "fault"}
    fast_path_result = from_json(
        concat(lit('{"pair":'), _wrap_with_checksum(json_str, checksum), lit("}")),
        fast_path_schema,
        options,
    )
    df = with_column_evaluated_once(
        df, "attempt", when(json_str.rlike(_ONLY_PLAIN_NUMBERS), fast_path_result)
    )
    succeeded = col("attempt.fault").isNull() & (
        get("attempt.pair", 1)["_seal"] == checksum
    )
    parsed = when(succeeded, get("attempt.pair", 0).dropFields("_seal"))
    return with_column_evaluated_once(
        df,
        col_name,
        parsed.otherwise(_parse_nested(json_str, string_schema, _strip_sentinel)),
    ).drop("attempt")


def _parse_nested(
    json_str: Column,
    string_schema: StructType,
    parse_scalar: Callable[[Column], Column],
) -> Column:
    """Parse each nesting level as strings, recursing into values that start like the expected object or array.

    String literals that start with a bracket or brace are first tagged with the sentinel so they are not mistaken
    for nested JSON.
    """

    def parse_value(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, ArrayType):
            elements = when(value.startswith("["), from_json(value, "array<string>"))
            return transform(
                elements, lambda element: parse_value(element, data_type.elementType)
            )
        if isinstance(data_type, MapType):
            entries = _let(map_entries(from_json(value, TEXT_MAP)), _deduplicate_keys)
            fields = when(value.startswith("{"), map_from_entries(entries))
            fields = transform_keys(fields, lambda key, _: _strip_sentinel(key))
            return transform_values(
                fields, lambda _, field: parse_value(field, data_type.valueType)
            )
        if isinstance(data_type, StructType):
            fields = _let(
                from_json(value, build_schema(*data_type.names)),
                lambda raw_fields: struct(
                    *[
                        parse_value(raw_fields[f.name], f.dataType).alias(f.name)
                        for f in data_type
                    ]
                ),
            )
            return when(value.startswith("{"), fields)
        return parse_scalar(value)

    quoted_json = regexp_replace(json_str, _UP_TO_OTHER_NUMBER + _NUMBER, '$1"$2"')
    tagged_json = regexp_replace(
        quoted_json, r'"(?=[{\[]|\\u00[57][bB])', f'"{_SENTINEL}'
    )
    checksum = xxhash64(json_str)
    return _let(
        from_json(
            _wrap_with_checksum(tagged_json, checksum),
            "array<string>",
            _STRICT_JSON_OPTIONS,
        ),
        lambda pair: when(
            get(pair, 1) == format_string('{"_seal":%s}', checksum),
            parse_value(get(pair, 0), string_schema),
        ),
    )


def _let(value: Column, body_fn: Callable[[Column], Column]) -> Column:
    """Apply ``body_fn`` to ``value``, evaluating ``value`` once regardless of how often it is referenced."""
    return transform(array(value), body_fn)[0]


def _deduplicate_keys(entries: Column) -> Column:
    reversed_keys = reverse(entries["key"])
    return F.filter(
        entries,
        lambda entry, index: array_position(reversed_keys, entry["key"])
        == size(entries) - index,
    )


def _strip_sentinel(value: Column) -> Column:
    return replace(value, lit(_SENTINEL))


def _scalar_or_null(value: Column) -> Column:
    return when(~value.startswith("{") & ~value.startswith("["), _strip_sentinel(value))


def escape_numbers(json_str: Column) -> Column:
    """Encode numbers that a parser would reformat as sentinel-tagged strings so they survive a JSON round trip."""
    return regexp_replace(json_str, _UP_TO_OTHER_NUMBER + _NUMBER, f'$1"{_SENTINEL}$2"')


def unescape_numbers(json_str: Column) -> Column:
    """Restore the numeric literals escaped by :func:`escape_numbers`."""
    return regexp_replace(json_str, f'"{_SENTINEL}([^"]*)"', "$1")


def _wrap_with_checksum(json_str: Column, checksum: Column) -> Column:
    """Wrap the input in a JSON array whose second element holds its checksum.

    Spark's parsers ignore trailing content after the first value. The checksum is parsed as the second element
    only if the input is exactly one JSON value, optionally surrounded by whitespace.
    """
    return concat(
        lit("["), json_str, lit(',{"_seal":'), checksum.cast("string"), lit("}]")
    )


def cast_from_string(column: Column, data_type: DataType) -> Column:
    """Recursively cast string values to the types in ``data_type``. Invalid values become null."""
    if _to_string_schema(data_type) == data_type:
        return column
    if isinstance(data_type, StructType):
        fields = [
            cast_from_string(column[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(column.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            column, lambda element: cast_from_string(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return transform_values(
            column, lambda _, value: cast_from_string(value, data_type.valueType)
        )
    if isinstance(data_type, IntegralType):
        return whole_number(column).try_cast(data_type)
    return amount(column) if data_type == MONEY else column.try_cast(data_type)


def cast_fields(raw_fields: Column, schema: StructType) -> list[Column]:
    """Cast a struct or map of strings to one typed column per field in ``schema``."""
    return [
        cast_from_string(raw_fields[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def _to_string_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_string_schema(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_string_schema(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(TEXT, _to_string_schema(data_type.valueType))
    return TEXT


def with_column_evaluated_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression, evaluating it exactly once per row.

    With a plain ``withColumn``, the optimizer would inline the expression into every downstream filter that
    references the column. Using a generator blocks that predicate pushdown.
    """
    return df.withColumn(col_name, explode(array(expr)))


def decode(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse JSON records into typed rows, keeping each record's ``seq``. Non-object values yield null fields."""
    payload_schema = StructType([field for field in schema if field.name != "seq"])
    parsed_df = with_json_object(records, "fields", col("value"), payload_schema)
    return parsed_df.select("seq", *cast_fields(col("fields"), payload_schema))


def decode_with_schema(records: DataFrame, schema: StructType) -> DataFrame:
    """Like :func:`decode`, but for arbitrary schemas. An object or array in a scalar field becomes null."""
    payload_schema = StructType([field for field in schema if field.name != "seq"])
    parsed_df = with_column_evaluated_once(
        records,
        "fields",
        _parse_nested(col("value"), _to_string_schema(payload_schema), _scalar_or_null),
    )
    return parsed_df.select("seq", *cast_fields(col("fields"), payload_schema))


def decode_trusted(records: DataFrame, schema: StructType) -> DataFrame:
    """Like :func:`decode`, but cheaper. Use for records serialized from typed rows by ``to_json``."""
    return records.select("seq", inline(array(from_json("value", schema))))


def drop_null_entries(fields: Column) -> Column:
    """Remove entries with null values from a map."""
    return map_filter(fields, lambda _, value: value.isNotNull())


def format_fields(fields: Column) -> Column:
    """Format a string map as ``name=value|name=value``, sorted by key. Skip nulls and return '' if none remain."""
    entries = sort_array(map_entries(fields))
    return concat_ws(
        "|", transform(entries, lambda entry: concat(entry.key, lit("="), entry.value))
    )
