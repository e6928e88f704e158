"""Test column expressions against Python's built-in string, datetime and JSON handling."""

import json
from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchflow.functions import json_values, lists, text, times
from tests import plain
from tests.odd_tables import INVALID_TIMESTAMPS
from tests.support import create_df, collect_rows, utc

JSON_TEXT = st.text(alphabet='ab1-:,"\\[]{} \né😀uD', max_size=6)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | JSON_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(JSON_TEXT, children, max_size=3),
    max_leaves=8,
)


def apply(spark, column_fn, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [
        row["result"]
        for row in collect_rows(df.select(column_fn(F.col("value")).alias("result")))
    ]


def parse_json_literals(spark, parser, literals):
    def parse(document):
        return parser(
            F.from_json(json_values.mark_scalars(document), "value string")["value"]
        )

    return apply(spark, parse, [f'{{"value" : {literal} }}' for literal in literals])


def test_match_key_normalizes_only_ascii_case_and_spaces(spark):
    assert apply(
        spark, text.match_key, [" ICU ", "ICU\t", "ÑORD", "\xa0A", "", None]
    ) == (["icu", "icu\t", "Ñord", "\xa0a", "", None])


def test_text_normalization_handles_unicode(spark):
    names = [
        "\xa0Practice \t Area\u20031\n",
        "ÁREA",
        "Over 18?",
        "ΟΔΟΣ",
        "\u3000\x1f",
        "zero\u200bwidth",
        "a_ b",
    ]
    assert apply(spark, text.fold, names) == [name.strip().lower() for name in names]
    normalized = apply(spark, text.field_name, names)
    assert normalized == [
        "practice_area_1",
        "área",
        "over_18?",
        "οδος",
        "",
        "zero\u200bwidth",
        "a__b",
    ]
    assert apply(spark, text.field_name, normalized) == normalized


def test_members_removes_nulls_and_duplicates_preserving_order(spark):
    values = [["b", None, "a", "b"], [], [None], None]
    assert apply(spark, lists.members, values, "array<string>") == [
        ["b", "a"],
        [],
        [],
        [],
    ]


def test_timestamp_parsing_is_strict(spark):
    valid_timestamps = {
        "2021-04-20": utc(2021, 4, 20),
        "2021-04-20 10:30": utc(2021, 4, 20, 10, 30),
        "2021-04-20T10:30-00:30": utc(2021, 4, 20, 11),
        "2021-04-20T00:10:05.1234569+23:00": utc(2021, 4, 19, 1, 10, 5, 123456),
        "1969-12-31T23:59:59.5Z": utc(1969, 12, 31, 23, 59, 59, 500000),
        "2020-02-29T23:59:59Z": utc(2020, 2, 29, 23, 59, 59),
    }
    assert apply(spark, times.parse_instant, valid_timestamps) == list(
        valid_timestamps.values()
    )
    assert set(
        apply(
            spark,
            times.parse_instant,
            [*INVALID_TIMESTAMPS, "2021-04-20T10:00+05:60", "٢٠٢١-04-20"],
        )
    ) == {None}


def test_calendar_dates_use_requested_time_zone(spark):
    timestamps = [
        utc(2021, 3, 14, 5, 59),
        utc(2021, 3, 15, 5),
        utc(1969, 12, 31, 23, 59, 59, 999999),
    ]
    assert apply(
        spark, lambda ts: times.local_date(ts, "US/Central"), timestamps, "timestamp"
    ) == ([date(2021, 3, 13), date(2021, 3, 15), date(1969, 12, 31)])
    assert apply(spark, times.week_start, timestamps, "timestamp") == (
        [date(2021, 3, 8), date(2021, 3, 15), date(1969, 12, 29)]
    )


def test_json_numbers_preserve_original_formatting(spark):
    numbers = [
        "1.50",
        "1e3",
        "-0",
        "2.0",
        "12345678.5",
        "1E-400",
        "123456789012345678901234567890123456789012",
    ]
    assert parse_json_literals(spark, json_values.as_text, numbers) == numbers
    assert parse_json_literals(
        spark, json_values.as_text, ['[1.0, [null], ["a", [2e0]]]', '{"a" : [1.10]}']
    ) == (["1.0, , a, 2e0", '{"a":[1.10]}'])


def test_json_objects_preserve_unicode_and_backslashes(spark):
    value = {"😀": ["é😀", "\\uD83D\\uDE00"]}
    assert parse_json_literals(spark, json_values.as_text, [json.dumps(value)]) == [
        plain.value_text(value)
    ]


def test_json_strings_are_not_coerced_to_other_types(spark):
    quoted_literals = ['"5"', '"true"', '"[1]"', '"{}"', '"null"', '"5:"', '""']
    assert set(parse_json_literals(spark, json_values.kind, quoted_literals)) == {
        "string"
    }
    assert (
        parse_json_literals(
            spark, json_values.as_integer, ["5", "-7", '"5"', "5.0", "true", "9" * 20]
        )
        == [5, -7] + [None] * 4
    )


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(JSON_VALUES, min_size=60, max_size=60))
def test_json_parsing_matches_python_for_arbitrary_values(spark, values):
    def parse(value):
        return F.struct(
            json_values.as_json(value),
            json_values.as_text(value),
            json_values.as_boolean(value),
        )

    for value, result in zip(
        values, parse_json_literals(spark, parse, map(json.dumps, values)), strict=True
    ):
        as_json, as_text, as_boolean = result.values()
        assert json.loads(as_json) == value
        assert as_text == plain.value_text(value)
        assert as_boolean == (None if value is None else bool(value))
