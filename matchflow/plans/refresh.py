"""Merge fetched documents and flag updates into the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.lists import bind_value
from matchflow.operators.heavy_hitters import find_hot_keys, sketch_keys
from matchflow.operators.latest import (
    latest_per_key,
    patch,
    upsert,
    upsert_copartitioned,
)
from matchflow.operators.lookup import lookup
from matchflow.operators.sieve import split_by_key_bitmap
from matchflow.plans.documents import to_typed_table
from matchflow.sources.tables import RECORD_TABLES, Records

SUPPRESSION_FLAG = "suppress_no_candidates_email"


def merge_table(stored: DataFrame, documents: DataFrame, table: str) -> DataFrame:
    """Upsert fetched documents into the stored table by id. Records missing from the fetch are retained."""
    if table == "tracking":
        stored = stored.dropDuplicates(["id"])
    return upsert(stored, to_typed_table(documents, table), "id")


def merge_in_buckets(
    stored: DataFrame, fetched: DataFrame, table: str, buckets: int
) -> DataFrame:
    """Upsert typed rows like `merge_table`, one task per id bucket. A table with matching buckets is not shuffled."""
    stored = stored.repartition(buckets, "id")
    if table == "tracking":
        stored = stored.dropDuplicates(["id"])
    return upsert_copartitioned(stored, fetched.repartition(buckets, "id"), "id")


def merge_in_passing(stored: DataFrame, fetched: DataFrame, table: str) -> DataFrame:
    """Upsert like `merge_in_buckets` for any partitioning, shuffling only rows that may be replaced or duplicated."""
    affected_ids = fetched.select("id")
    if table == "tracking":
        affected_ids = affected_ids.union(
            stored.groupBy("id").count().filter("count > 1").select("id")
        )
    elif affected_ids.isEmpty():
        return stored
    maybe_affected, unaffected = split_by_key_bitmap(stored, affected_ids, "id")
    if table == "tracking":
        maybe_affected = maybe_affected.dropDuplicates(["id"])
    return unaffected.union(upsert_copartitioned(maybe_affected, fetched, "id"))


def classify_merge_outcomes(
    stored: Records, merged: Records, fetched_ids: DataFrame
) -> DataFrame:
    """Classify each merged row as 'kept', 'inserted', 'unchanged' or 'updated', and list its changed columns."""
    tables = zip(RECORD_TABLES, stored, merged)
    return reduce(
        DataFrame.union,
        [
            _classify_changes(table, before, after, fetched_ids)
            for table, before, after in tables
        ],
    )


def _classify_changes(
    table: str, before: DataFrame, after: DataFrame, fetched_ids: DataFrame
) -> DataFrame:
    value_cols = sorted(set(before.columns) - {"id", "created_at"})
    table_fetched_ids = fetched_ids.filter(F.col("source_table") == table).select("id")
    old_rows = before.join(table_fetched_ids, "id", "left_semi").select(
        "id", F.struct(*value_cols).alias("old")
    )
    if table == "tracking":
        old_rows = old_rows.dropDuplicates(["id"])
    column_diff = F.concat_ws(
        ",",
        *[F.expr(f"if({name} <=> old.{name}, NULL, '{name}')") for name in value_cols],
    )
    changed_columns = F.when(F.isnotnull("old"), F.nullif(column_diff, F.lit("")))
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("changed_columns"), "unchanged")
        .otherwise("updated")
    )
    upserted_rows = (
        after.join(table_fetched_ids, "id", "left_semi")
        .join(old_rows, "id", "left")
        .withColumn("changed_columns", changed_columns)
        .select("id", outcome.alias("outcome"), "changed_columns")
    )
    unfetched_rows = after.join(table_fetched_ids, "id", "left_anti").select(
        "id", F.lit("kept"), F.lit(None)
    )
    return upserted_rows.union(unfetched_rows).select(
        F.lit(table).alias("source_table"), "*"
    )


def remap_linked_ids(df: DataFrame, link_col: str, id_mapping: DataFrame) -> DataFrame:
    """Remap ids in the array column `link_col` using (old id, new id) pairs, preserving order and unmapped ids."""
    exploded = df.select("id", F.posexplode(link_col).alias("place", "old_id"))
    id_mapping = id_mapping.toDF("old_id", "link")
    hot_keys = find_hot_keys(sketch_keys(exploded, ["old_id"]))
    # Prefilter so that only ids that may be in the mapping are shuffled for the lookup.
    maybe_mapped = split_by_key_bitmap(exploded, id_mapping, "old_id").suspects
    remapped = lookup(maybe_mapped, id_mapping, ["old_id"], busy=hot_keys).dropna(
        subset=["link"]
    )
    replacement = F.struct("place", F.lit(False).alias("is_old"), "link")
    replacements = remapped.groupBy("id").agg(
        F.collect_set(replacement).alias("_changes")
    )

    def original_entry(link: Column, position: Column) -> Column:
        return F.struct(
            position.alias("place"), F.lit(True).alias("is_old"), link.alias("link")
        )

    def first_link_per_position(entries: Column) -> Column:
        return F.filter(
            entries, lambda x, i: ~x["place"].eqNullSafe(F.get(entries, i - 1)["place"])
        )["link"]

    merged = bind_value(
        F.sort_array(F.concat("_changes", F.transform(link_col, original_entry))),
        first_link_per_position,
    )
    return (
        df.join(replacements, "id", "left")
        .withColumn(link_col, F.coalesce(merged, link_col))
        .select(*df.columns)
    )


def get_latest_flag_updates(flag_updates: DataFrame) -> DataFrame:
    """Return the update with the highest `seq` for each facility."""
    return latest_per_key(
        flag_updates.select("facility_id", "seq", "suppress"), ["facility_id"], ["seq"]
    )


def apply_flag_updates(facilities: DataFrame, flag_updates: DataFrame) -> DataFrame:
    """Set each facility's suppression flag from its latest update, leaving other columns unchanged."""
    changes = get_latest_flag_updates(flag_updates).selectExpr(
        "facility_id AS id", f"suppress AS {SUPPRESSION_FLAG}"
    )
    return patch(facilities, changes, "id")
