"""Edge case tests for column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit

from tillhouse.functions import dashboard, numbers, times
from tillhouse.functions.documents import format_fields, with_json_object
from tillhouse.schemas import DISPLAYS, LONG, TEXT_MAP, build_schema
from tillhouse.session import configured


@pytest.fixture
def evaluate(spark):
    """Return a function that applies an expression to each input and returns a dict of input to result."""

    def run(expression, inputs):
        df = spark.range(1).select(explode(array(*map(lit, inputs))).alias("input"))
        return dict(df.select("input", expression(F.col("input"))).collect())

    return run


def test_parse_datetime_accepts_only_valid_timestamps_in_exact_format(evaluate):
    invalid = [
        "2024-02-30 10:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 23:59:60",
        "2024-3-1 12:00:00",
        "2024-03-01",
    ]
    invalid += [
        "0000-00-00 00:00:00",
        "2024-03-01T12:00:00",
        "2024-03-01 12:00:00\n",
        "1709265600000",
        "",
        None,
    ]
    expected = {
        "2020-12-21 22:58:26": 1608562706000,
        "1970-01-01 00:00:00": -8 * times.HOUR_MS,
    }
    expected |= dict.fromkeys(invalid)
    assert evaluate(times.parse_datetime, expected) == expected


def test_datetime_strings_round_trip_across_dst_and_calendar_gaps(evaluate):
    timestamps = [
        "2024-03-10 02:30:00",
        "1582-10-10 00:00:00",
        "1969-12-31 23:59:59",
        "9999-12-30 00:00:00",
    ]
    results = evaluate(
        lambda col: times.format_datetime(times.parse_datetime(col) + 999), timestamps
    )
    assert results == dict(zip(timestamps, timestamps))


def test_local_day_rolls_over_at_local_midnight_and_clamps_out_of_range_timestamps(
    evaluate,
):
    midnight = times.day_start(date(2024, 3, 2))
    expected = {midnight - 1: date(2024, 3, 1), midnight: date(2024, 3, 2)}
    expected |= {2**63 - 1: date.max, -(2**62): date.min}
    assert evaluate(times.local_day, expected) == expected


def test_utc_offset_is_configurable(spark, evaluate):
    with configured(spark, {times.UTC_OFFSET_KEY: "-03:30"}):
        assert evaluate(times.format_datetime, [0]) == {0: "1969-12-31 20:30:00"}


def test_age_uses_365_day_years_and_truncates_toward_zero(evaluate):
    expected = {
        "2000-01-01": 20,
        "2020-12-26": 0,
        "2020-12-27": -1,
        "2001-02-29": None,
        "2000-1-1": None,
    }
    assert (
        evaluate(
            lambda col: times.age_years(times.parse_date(col), date(2019, 12, 28)),
            expected,
        )
        == expected
    )


def test_numbers_are_parsed_strictly(evaluate):
    integers = {"007": 7, "-0": 0, "9" * 18: 10**18 - 1} | dict.fromkeys(
        ["1" * 19, " 7", "7\n", "+7", "1,6", "1.0", "７"]
    )
    assert evaluate(numbers.whole_number, integers) == integers
    amounts = {"-1.5": Decimal("-1.50"), "9" * 14: Decimal("9" * 14)} | dict.fromkeys(
        ["1.005", "1.", ".5", "1e2"]
    )
    assert evaluate(numbers.amount, amounts) == amounts


def test_rounded_ratio_rounds_half_away_from_zero(evaluate):
    expected = {
        1: Decimal("0.13"),
        -1: Decimal("-0.13"),
        3: Decimal("0.38"),
        0: Decimal(0),
    }
    assert evaluate(lambda col: numbers.rounded_ratio(col, 8, 2), expected) == expected


def test_visit_ratios_round_duration_twice_and_are_zero_without_visitors_or_visits(
    spark,
):
    totals_df = spark.sql(
        "VALUES (1, 2, 1, 5, 2099), (0, 2, 1, 5, 2099), (1, 0, 0, 5, 9) AS sums(uv_ct, sv_ct, uj_ct, pv_ct, dur_sum)"
    )
    ratios = totals_df.select(*dashboard.visit_ratios().values()).collect()
    assert ratios == [(50, Decimal("1.1"), Decimal("2.5")), (0, 0, 0), (0, 0, 0)]


def test_source_weights(evaluate):
    expected = {"SEARCH": 10, "ORDER": 3, "CART": 2, "CLICK": 1, "search": 0, None: 0}
    assert evaluate(dashboard.source_weight, expected) == expected


def parse_json_objects(spark, json_strings, schema):
    df = spark.range(1).select(explode(lit(list(json_strings))).alias("text"))
    return with_json_object(df, "object", F.col("text"), schema)


def test_malformed_or_non_object_json_parses_to_null(spark):
    # Synthetic, intentionally invalid inputs.
    json_strings = [
        '{"a":1}x',
        '{"a":1}{}',
        '{"a":1},{"_seal":0}',
        '{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
    ]
    json_strings += ['{"a":1.}', "{1.5:2}", '{"a":', "[{}]", "null", "7", '""', ""]
    assert (
        parse_json_objects(spark, json_strings, build_schema("a"))
        .filter("object IS NOT NULL")
        .collect()
        == []
    )


def test_type_mismatch_in_one_field_does_not_affect_other_fields(spark):
    schema = build_schema(page=build_schema("id"), displays=DISPLAYS, ts=LONG)
    json_strings = [
        ' {"page":"x","displays":[1,{"item":2}],"t\\u0073":"3"}\n',
        '{"page":{"id":true},"displays":{},"ts":3}',
    ]
    assert [
        row.object for row in parse_json_objects(spark, json_strings, schema).collect()
    ] == [
        (None, [None, ("2", None)], "3"),
        (("true",), None, "3"),
    ]


def test_stringified_object_parses_to_null_and_duplicate_keys_keep_last_value(spark):
    schema = build_schema("a", page=build_schema("id"), displays=DISPLAYS, row=TEXT_MAP)
    json_string = r'{"a":1,"a":"[\"{","page":"\u007b}","displays":["{}",{"item":-0}],"row":{"{":1,"k":2,"{":"[3]"}}'
    parsed = parse_json_objects(spark, [json_string], schema).first().object
    assert parsed == ('["{', None, [None, ("-0", None)], {"k": "2", "{": "[3]"})


def test_unquoted_decimals_preserve_precision(spark):
    json_string = '{"row":{"c":12345678.90,"a": -1.50 ,"b":"x\\":1.0,","n":null,"d":1234567890123456789012.10}}'
    formatted = (
        parse_json_objects(spark, [json_string], build_schema(row=TEXT_MAP))
        .select(format_fields(F.col("object.row")))
        .first()[0]
    )
    assert formatted == 'a=-1.50|b=x":1.0,|c=12345678.90|d=1234567890123456789012.10'


def test_large_json_documents_are_parsed_without_truncation(spark):
    trace = "at a(b:1)\\n" * 50_000
    parsed_df = parse_json_objects(
        spark,
        [f'{{"trace":"{trace}","a":1.0}}', f'{{"trace":"{trace}","a":1}}'],
        build_schema("a"),
    )
    assert parsed_df.select("object.a").collect() == [("1.0",), ("1",)]
