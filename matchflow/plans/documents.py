"""Convert ingested records to documents with normalised field names, and documents to their storage formats.

A document's `fields` is an array of `(name, raw_name, value)` structs, unique by name. Values are JSON
with marked scalars (see `json_values.mark_scalars`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions import json_values
from matchflow.functions.text import field_name
from matchflow.operators.latest import latest_per_key
from matchflow.sources.pages import ARRIVAL_ORDER, valid_records
from matchflow.sources.tables import (
    BOOLEAN,
    INTEGER,
    LIST,
    RECORD_TABLES,
    SCHEMAS,
    TEXT,
)

DOCUMENT_KEY = ["source_table", "id"]
SNAPSHOT_SCHEMA = "source_table string, id string, fields string, created_at timestamp, page_no bigint, record_pos int"

_PARSERS_BY_TYPE = {
    TEXT: json_values.as_text,
    LIST: json_values.as_text_list,
    BOOLEAN: json_values.as_boolean,
    INTEGER: json_values.as_integer,
}
# Columns whose source field has a different name in the record store.
_COLUMN_TO_FIELD = {"candidate_count": "count"}


def normalize_fields(records: DataFrame) -> DataFrame:
    """Replace `raw_fields` with `fields`. If names collide after normalisation, keep the last occurrence."""
    names = F.col("name")
    fields = F.arrays_zip(
        names,
        F.map_keys("raw_fields").alias("raw_name"),
        F.map_values("raw_fields").alias("value"),
    )

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(names, index + 2, F.size(names)), field["name"]
        )

    has_collision = F.size(F.array_distinct(names)) < F.size(names)
    return (
        records.withColumn("name", F.transform(F.map_keys("raw_fields"), field_name))
        .withColumn(
            "fields",
            F.when(has_collision, F.filter(fields, is_last_occurrence)).otherwise(
                fields
            ),
        )
        .drop("raw_fields", "name")
    )


def get_latest_documents(parsed: DataFrame) -> DataFrame:
    """Return the last ingested version of each record in `RECORD_TABLES`. It fully replaces earlier versions."""
    records = valid_records(parsed).filter(F.col("source_table").isin(*RECORD_TABLES))
    return normalize_fields(latest_per_key(records, DOCUMENT_KEY, ARRIVAL_ORDER))


def explode_fields(documents: DataFrame) -> DataFrame:
    """Return one row per field, with `field_name`, `raw_name`, `json_kind` and `value_text`."""
    value = F.col("value")
    return (
        documents.select("*", F.inline_outer("fields"))
        .dropna(subset=["name"])
        .withColumnRenamed("name", "field_name")
        .withColumns(
            {
                "json_kind": json_values.kind(value),
                "value_text": json_values.as_text(value),
            }
        )
        .drop("fields", "value")
    )


def field_map(
    fields: Column | str, read: Callable[[Column], Column] = json_values.as_text
) -> Column:
    """Convert a document's fields to a map from name to value, parsing each value with `read`."""
    return F.map_from_entries(
        F.transform(fields, lambda field: F.struct(field["name"], read(field["value"])))
    )


def to_typed_table(
    documents: DataFrame, table: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert one table's documents to its storage schema, followed by the document columns in `keep`.

    Missing fields become null and unknown fields are ignored.
    """
    schema = SCHEMAS[table]
    columns = [column for column in schema if column.name not in ("id", "created_at")]
    df = documents.filter(F.col("source_table") == table)
    for data_type, parser in _PARSERS_BY_TYPE.items():
        names = [column.name for column in columns if column.dataType == data_type]
        if names:
            df = _extract_fields(
                df, {name: _COLUMN_TO_FIELD.get(name, name) for name in names}, parser
            )
    return df.select(*schema.names, *keep)


def _extract_fields(
    df: DataFrame, column_to_field: dict[str, str], read: Callable[[Column], Column]
) -> DataFrame:
    selected_fields = F.filter(
        "fields", lambda field: field["name"].isin(*column_to_field.values())
    )
    exprs = [
        f"try_element_at(_values, '{field}') AS {column}"
        for column, field in column_to_field.items()
    ]
    return (
        df.withColumn("_wanted", selected_fields)
        .withColumn("_values", _parse_selected_fields(read))
        .selectExpr("*", *exprs)
    )


@cache
def _parse_selected_fields(read: Callable[[Column], Column]) -> Column:
    """Parse `_wanted` into a map. Cached because building the large parser expressions would dominate a micro-batch."""
    return field_map("_wanted", read)


def to_snapshot(documents: DataFrame) -> DataFrame:
    """Serialise documents to the snapshot format, where `fields` is a plain JSON object with normalised names."""

    def to_json_member(field: Column) -> Column:
        return F.concat_ws(
            ":",
            json_values.quote_json_string(field["name"]),
            json_values.as_json(field["value"]),
        )

    fields_json = F.concat(
        F.lit("{"), F.array_join(F.transform("fields", to_json_member), ","), F.lit("}")
    )
    return documents.select(
        *DOCUMENT_KEY, fields_json.alias("fields"), "created_at", *ARRIVAL_ORDER
    )


def from_snapshot(snapshot: DataFrame) -> DataFrame:
    """Deserialise a snapshot into documents. The inverse of `to_snapshot`."""
    entries = F.map_entries(
        F.from_json(json_values.mark_scalars("fields"), "map<string, string>")
    )

    def to_field_struct(entry: Column) -> Column:
        return F.struct(
            entry["key"].alias("name"),
            entry["key"].alias("raw_name"),
            entry["value"].alias("value"),
        )

    return snapshot.withColumn("fields", F.transform(entries, to_field_struct))


def summarize(documents: DataFrame) -> DataFrame:
    """Render each document as one line of 'name=value' pairs, sorted by name and joined with '|'."""

    def format_field(field: Column) -> Column:
        return F.concat_ws(
            "", field["name"], F.lit("="), json_values.as_text(field["value"])
        )

    return documents.select(
        *DOCUMENT_KEY,
        "page_no",
        F.size("fields").alias("field_count"),
        F.array_join(F.transform(F.sort_array("fields"), format_field), "|").alias(
            "content"
        ),
    )
