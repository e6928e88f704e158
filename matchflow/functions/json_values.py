"""Helpers for loosely typed JSON values that preserve both their type and their original text.

Reading a value as a string loses its type (`5` and `"5"` are indistinguishable), and every JSON reader in
Spark normalizes numbers (`1.50` becomes `1.5`). So scalars are given a *type marker* before parsing:
the string `"abc"` becomes `":abc"` and the number `1.50` becomes `"1.50:"`. A marked value can then be
parsed losslessly as a string, and its first character identifies its type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Skips punctuation, literals and object keys between the previous value and the next. Matching stops
# at malformed JSON, so invalid input stays invalid.
_SKIP_TO_VALUE_PATTERN = rf'\G((?:[^"\d-]++|"{_STRING_BODY_PATTERN}"(?=\s*:))*+)'


def mark_scalars(document: Column | str) -> Column:
    """Add type markers to the strings and numbers in a JSON document."""
    return F.regexp_replace(
        document,
        rf'{_SKIP_TO_VALUE_PATTERN}(?:({_NUMBER_PATTERN})(?!\s*:)|"({_STRING_BODY_PATTERN})")',
        '$1"$2:$3"',
    )


def _unmark_scalars(document: Column) -> Column:
    return F.regexp_replace(
        document,
        rf'{_SKIP_TO_VALUE_PATTERN}(?:"({_NUMBER_PATTERN}):"|("):({_STRING_BODY_PATTERN}"))',
        "$1$2$3$4",
    )


def kind(value: Column) -> Column:
    """Return the JSON type of a marked value: 'string', 'number', 'boolean', 'list', 'object' or 'null'."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(":"), "string")
        .when(value.startswith("["), "list")
        .when(value.startswith("{"), "object")
        .when(value.endswith(":"), "number")
        .otherwise("boolean")
    )


def as_string(value: Column) -> Column:
    """Return the content of a JSON string, or null for any other type."""
    return F.when(value.startswith(":"), F.substr(value, F.lit(2)))


def as_integer(value: Column) -> Column:
    """Cast a JSON integer to bigint. Return null on overflow or for any other value."""
    return F.regexp_extract(value, r"\A(-?\d+):\z", 1).try_cast("bigint")


def as_boolean(value: Column) -> Column:
    """Return the value's truthiness: false for false, zero and empty values, null for null, otherwise true."""
    return ~value.rlike(r"\A(?:false|-?0(?:\.0+)?(?:[eE].+)?:|:|\[]|\{})\z")


def _as_array(value: Column) -> Column:
    return F.when(value.startswith("["), F.from_json(value, "array<string>")).otherwise(
        F.array(value)
    )


def _flatten_one_level(values: Column, _level: Column) -> Column:
    def parse_elements(value: Column) -> Column:
        is_empty_or_all_null = value.rlike(r"\A\[(?:null,?)*+]\z")
        return F.when(is_empty_or_all_null, F.array(F.lit(":"))).otherwise(
            _as_array(value)
        )

    return F.flatten(F.transform(values, parse_elements))


def _object_to_text(value: Column) -> Column:
    """Render an object as compact JSON, unescaping the surrogate pairs (e.g. emoji) that Spark escapes in nested text."""

    def unescape(token: Column) -> Column:
        character = F.from_json(F.format_string('["%s"]', token), "array<string>")[0]
        return F.when(token.startswith("\\uD"), character).otherwise(token)

    tokens = F.regexp_extract_all(
        _unmark_scalars(value), F.lit(r"\\uD[89AB]..\\uD[C-F]..|\\.|[^\\]++"), 0
    )
    return F.array_join(F.transform(tokens, unescape), "")


def _element_to_text(value: Column) -> Column:
    return (
        as_string(value)
        .when(value.startswith("{"), _object_to_text(value))
        .otherwise(F.btrim(value, F.lit(":")))
    )


def as_text(value: Column) -> Column:
    """Format a value as a spreadsheet cell: scalars verbatim, arrays joined by ', ', objects as compact JSON."""
    # A directly nested array can only start after '[' or ',', so counting those bounds the nesting depth.
    levels = F.sequence(F.lit(0), F.regexp_count(value, F.lit(r"(?<=[\[,])\[")))
    leaves = F.aggregate(levels, F.array(value), _flatten_one_level)
    joined = F.array_join(F.transform(leaves, _element_to_text), ", ")
    return F.when(value.startswith("["), joined).otherwise(_element_to_text(value))


def as_text_list(value: Column) -> Column:
    """Format each array element as text, preserving nulls. A non-array value is treated as a single-element array."""
    return F.when(value.isNotNull(), F.transform(_as_array(value), as_text))


def quote_json_string(text: Column) -> Column:
    """Encode text as a JSON string literal."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def as_json(value: Column) -> Column:
    """Convert a marked value back to plain JSON."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(":"), quote_json_string(as_string(value)))
        .when(value.endswith(":"), F.btrim(value, F.lit(":")))
        .otherwise(_unmark_scalars(value))
    )
