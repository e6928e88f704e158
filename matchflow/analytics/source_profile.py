"""Data profiling for the record store: field usage, schema drift and value changes between fetches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions import json_values
from matchflow.operators import running
from matchflow.plans.documents import (
    DOCUMENT_KEY,
    field_map,
    explode_fields,
    normalize_fields,
)
from matchflow.scratch import materialize
from matchflow.sources.pages import ARRIVAL_ORDER


def infer_headers(documents: DataFrame) -> DataFrame:
    """Return each table's sorted field names, with counts of documents where the field is present and non-empty."""
    # A document without fields yields one row with a null name, so counting first rows gives the document count.
    fields = documents.select(
        "source_table", F.posexplode_outer("fields").alias("place", "field")
    )
    field_counts = materialize(
        fields.groupBy("source_table", F.col("field.name").alias("field_name")).agg(
            F.count("*").alias("records_with_field"),
            F.count_if(json_values.as_text(F.col("field.value")) != "").alias(
                "records_filled"
            ),
            F.count_if(F.zeroifnull("place") == 0).alias("first_rows"),
        )
    )
    table_totals = field_counts.groupBy("source_table").agg(
        F.sum("first_rows").alias("records_total")
    )
    named_fields = field_counts.dropna(subset=["field_name"])
    return (
        running.with_running_aggregates(
            named_fields, ["source_table"], ["field_name"], place=running.row_count()
        )
        .join(table_totals, "source_table")
        .selectExpr(
            "source_table",
            "field_name",
            "int(place + 1) AS column_no",
            "records_with_field",
            "records_filled",
            "records_total",
        )
    )


def schema_drift(records: DataFrame) -> DataFrame:
    """Summarize occurrences, name variants and first/last seen times per field and JSON type, flagging the most common type."""
    frequency_window = Window.partitionBy("source_table", "field_name").orderBy(
        F.desc("occurrences"), "json_kind"
    )
    return (
        explode_fields(normalize_fields(records))
        .groupBy("source_table", "field_name", "json_kind")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("raw_name").alias("spellings"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
        .withColumn("is_usual_kind", F.row_number().over(frequency_window) == 1)
    )


def record_change_log(records: DataFrame) -> DataFrame:
    """Return one row per field whose text differs between consecutive fetched versions of a record."""

    def build_comparison(name: Column, old: Column, new: Column) -> Column:
        return F.struct(
            name.alias("field_name"), old.alias("old_value"), new.alias("new_value")
        )

    versions = normalize_fields(records).select(
        *DOCUMENT_KEY, *ARRIVAL_ORDER, field_map("fields").alias("texts")
    )
    version = F.struct(*ARRIVAL_ORDER, F.map_entries("texts").alias("texts"))
    with_previous = running.with_running_aggregates(
        materialize(versions),
        DOCUMENT_KEY,
        ARRIVAL_ORDER,
        before=running.running_max(version),
    )
    comparisons = F.map_values(
        F.map_zip_with(F.map_from_entries("before.texts"), "texts", build_comparison)
    )
    change_kind = (
        F.when(F.isnull("old_value"), "set")
        .when(F.isnull("new_value"), "cleared")
        .otherwise("changed")
    )
    return (
        with_previous.select(*ARRIVAL_ORDER, *DOCUMENT_KEY, F.inline(comparisons))
        .filter("NOT (old_value <=> new_value)")
        .select(
            *ARRIVAL_ORDER,
            "field_name",
            *DOCUMENT_KEY,
            "old_value",
            "new_value",
            change_kind.alias("change_kind"),
        )
    )
