"""Jobs that load and update the stored tables. Each job publishes a new version and returns its folder.

Each version of the five typed tables includes all the state that later refreshes, merges and mailings
need from earlier versions: the aliases of removed sign-ups and each facility's last fetch time. Once a
version is bucketed by ID, all later versions are bucketed too.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow import files
from matchflow.analytics.clusters import superseded_signups
from matchflow.buckets import bucket_count, write_bucketed
from matchflow.plans import aliases
from matchflow.plans.documents import (
    DOCUMENT_KEY,
    SNAPSHOT_SCHEMA,
    get_latest_documents,
    to_snapshot,
    to_typed_table,
)
from matchflow.plans.fetches import from_finished_fetches, judge_fetches
from matchflow.plans.refresh import (
    apply_flag_updates,
    merge_in_buckets,
    merge_in_passing,
)
from matchflow.scratch import materialize, scratch_scope
from matchflow.session import run_concurrently, shuffle_partitions, using_settings
from matchflow.sinks.editions import VersionedFolder, get_versioned_folder
from matchflow.sources.pages import parse_pages, quarantined_records
from matchflow.sources.tables import (
    RECORD_TABLES,
    SCHEMAS,
    Records,
    read_folders,
    read_records,
    table_path,
)

QUARANTINE = "quarantine"
FETCHES = "fetches"
TO_REFETCH = "to_refetch"
FETCHED_IDS = "fetched_ids"
LAST_FETCHED = "last_fetched"
REMOVED_SIGNUPS = "removed_signups"
ALIASES = "aliases"

_SNAPSHOT = "snapshot"
_TABLES = "tables"
_PATCHED = "patched_facilities"
# Spark's default Parquet timestamp type has no statistics, which queries for recent mailings need to skip older files.
_TIMESTAMP_MICROS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


@scratch_scope()
def generate_database(
    pages: DataFrame, out_dir: str, finished_only: bool = False
) -> str:
    """Build a snapshot from the pages alone: five tables of `id` and JSON `fields`, plus a quarantine table.

    With `finished_only`, incomplete fetches are skipped. The fetch statuses from `plans.fetches` are
    then written too, along with a separate table of the incomplete fetches to retry.
    """
    with get_versioned_folder(
        pages.sparkSession, out_dir, "database"
    ).writing() as folder:
        documents, audit_tables = _load_documents(pages, finished_only)
        writers = {name: df.write for name, df in audit_tables.items()}
        writers[_SNAPSHOT] = to_snapshot(documents).write.partitionBy("source_table")
        write_tasks = [
            partial(writer.parquet, table_path(folder, name))
            for name, writer in writers.items()
        ]
        run_concurrently(pages.sparkSession, write_tasks)
    return folder


def is_database(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains a `generate_database` snapshot rather than typed tables."""
    return files.exists(spark, table_path(folder, _SNAPSHOT))


def read_database(
    spark: SparkSession, folder: str, table: str | None = None
) -> DataFrame:
    """Read one table from a `generate_database` snapshot, or all five with a `source_table` column."""
    if table not in (None, *RECORD_TABLES):
        raise ValueError(f"there is no table {table!r}")
    snapshot = spark.read.schema(SNAPSHOT_SCHEMA).parquet(table_path(folder, _SNAPSHOT))
    return (
        snapshot.filter(F.col("source_table") == table).drop("source_table")
        if table
        else snapshot
    )


@scratch_scope()
def refresh_tables(
    stored: Records,
    pages: DataFrame,
    out_dir: str,
    finished_only: bool = False,
    buckets: int | None = None,
    dry_run: bool = False,
) -> str:
    """Upsert the fetched records into the five typed tables, and write the quarantine table and fetched IDs.

    Sign-ups removed by a merge in `out_dir` stay removed, and fetched links to them are remapped to survivor IDs.

    Args:
        stored: The existing tables. Only rows that may change are shuffled, unless the tables are rebucketed.
        finished_only: See `generate_database`.
        buckets: Number of buckets. Defaults to that of the latest version, or no bucketing for the first.
        dry_run: Publish under `<out_dir>/dry_runs`, which real jobs never read.
    """
    spark = pages.sparkSession
    buckets = buckets or _latest_bucket_count(spark, out_dir)
    documents, aux_tables = _load_documents(pages, finished_only)
    documents = materialize(documents)
    fetched = {name: to_typed_table(documents, name) for name in RECORD_TABLES}
    if (alias_df := read_state_table(spark, out_dir, ALIASES)) is not None:
        stored, fetched, aux_tables[ALIASES] = (
            apply_signup_merges(stored, out_dir),
            aliases.apply_aliases(fetched, alias_df),
            alias_df,
        )

    fetch_times = documents.filter("source_table = 'facilities'").select(
        "id", "fetched_at"
    )
    if (
        previous_fetch_times := read_state_table(spark, out_dir, LAST_FETCHED)
    ) is not None:
        fetch_times = (
            fetch_times.union(previous_fetch_times)
            .groupBy("id")
            .agg(F.max("fetched_at").alias("fetched_at"))
        )
    aux_tables |= {
        FETCHED_IDS: documents.select(*DOCUMENT_KEY),
        LAST_FETCHED: fetch_times,
    }
    merge_fn = (
        partial(merge_in_buckets, buckets=buckets) if buckets else merge_in_passing
    )
    merge_tasks = [
        partial(merge_fn, df, fetched[name], name)
        for name, df in stored._asdict().items()
    ]
    merged = dict(zip(stored._fields, run_concurrently(spark, merge_tasks)))
    versioned_folder = get_versioned_folder(
        spark, f"{out_dir}/dry_runs" if dry_run else out_dir, _TABLES
    )
    return _publish(versioned_folder, merged | aux_tables, buckets)


def read_latest_records(spark: SparkSession, out_dir: str) -> Records:
    """Read the latest tables published in `out_dir`, which are the input to the next refresh."""
    return read_records(spark, get_versioned_folder(spark, out_dir, _TABLES).latest())


def read_state_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """Read `ALIASES` or `LAST_FETCHED` from the latest version in `out_dir`, or None before the first merge or refresh."""
    for folder in _latest_version(spark, out_dir):
        if files.exists(spark, table_path(folder, name)):
            return read_output(spark, folder, name)
    return None


def apply_signup_merges(records: Records, out_dir: str) -> Records:
    """Apply the sign-up merges in `out_dir` to `records`. Records that already reflect them are returned unchanged."""
    alias_df = read_state_table(records.candidates.sparkSession, out_dir, ALIASES)
    if alias_df is None or aliases.are_aliases_applied(records.candidates, alias_df):
        return records
    return Records(**aliases.apply_aliases(records._asdict(), alias_df))


def load_table(pages: DataFrame, table: str, out_dir: str) -> str:
    """Write one table's fetched records using its schema, without merging in stored records."""
    documents = get_latest_documents(
        parse_pages(pages.filter(F.col("source_table") == table))
    )
    versioned_folder = get_versioned_folder(
        pages.sparkSession, out_dir, f"fetched_{table}"
    )
    return _publish(versioned_folder, {table: to_typed_table(documents, table)})


def quarantine_pages(pages: DataFrame, out_dir: str) -> str:
    """Validate the pages without loading them, and write the quarantine table."""
    return _publish(
        get_versioned_folder(pages.sparkSession, out_dir, QUARANTINE),
        {QUARANTINE: quarantined_records(parse_pages(pages))},
    )


def patch_facilities(
    facilities: DataFrame, flag_updates: DataFrame, out_dir: str
) -> str:
    """Write the facilities with the pending suppression-flag updates applied.

    The updates are stored in the same version and take effect in the next candidate mailing in `out_dir`.
    """
    versioned_folder = get_versioned_folder(facilities.sparkSession, out_dir, _PATCHED)
    patched = apply_flag_updates(facilities, flag_updates)
    return _publish(
        versioned_folder, {"facilities": patched, "flag_updates": flag_updates}
    )


def read_published_patches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all flag updates published by `patch_facilities` in `out_dir`."""
    folders = get_versioned_folder(spark, out_dir, _PATCHED).published().values()
    return read_folders(
        spark,
        SCHEMAS["flag_updates"],
        [table_path(folder, "flag_updates") for folder in folders],
    )


@scratch_scope()
def merge_duplicate_signups(tables: Mapping[str, DataFrame], out_dir: str) -> str:
    """Deduplicate sign-ups, keeping each person's latest and remapping tags and mailing history to it.

    `tables` must contain 'candidates', 'candidate_tags' and 'tracking'; other tables are copied to the new
    version unchanged. The version also includes the sign-ups removed by this merge and the alias table, which
    maps each `candidate_id` removed by any merge in `out_dir` to its current `survivor_id`.
    """
    spark = tables["candidates"].sparkSession
    buckets = _latest_bucket_count(spark, out_dir) or shuffle_partitions(spark)
    previous_aliases = read_state_table(spark, out_dir, ALIASES)
    candidates = (
        tables["candidates"]
        if previous_aliases is None
        else aliases.drop_merged_candidates(tables["candidates"], previous_aliases)
    )
    removed_signups = materialize(superseded_signups(candidates))
    all_aliases = (
        removed_signups
        if previous_aliases is None
        else materialize(aliases.extend_aliases(previous_aliases, removed_signups))
    )

    aux_tables = {REMOVED_SIGNUPS: removed_signups, ALIASES: all_aliases}
    if (fetch_times := read_state_table(spark, out_dir, LAST_FETCHED)) is not None:
        aux_tables[LAST_FETCHED] = fetch_times
    merged = {
        name: df.repartition(buckets, "id") if name in RECORD_TABLES else df
        for name, df in aliases.apply_aliases(tables, all_aliases).items()
    }
    return _publish(
        get_versioned_folder(spark, out_dir, _TABLES), merged | aux_tables, buckets
    )


def read_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table by name from a folder returned by one of these jobs."""
    return spark.read.parquet(table_path(folder, name))


def _load_documents(
    pages: DataFrame, finished_only: bool
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the latest documents and the audit tables that describe excluded records and fetches."""
    parsed = materialize(parse_pages(pages))
    audit_tables = {QUARANTINE: quarantined_records(parsed)}
    if finished_only:
        fetches = materialize(judge_fetches(pages, parsed))
        audit_tables |= {
            FETCHES: fetches,
            TO_REFETCH: fetches.filter("status <> 'complete'"),
        }
        parsed = from_finished_fetches(parsed, fetches)
    return get_latest_documents(parsed), audit_tables


def _latest_version(spark: SparkSession, out_dir: str) -> list[str]:
    return list(get_versioned_folder(spark, out_dir, _TABLES).published().values())[-1:]


def _latest_bucket_count(spark: SparkSession, out_dir: str) -> int | None:
    counts = [
        bucket_count(spark, table_path(folder, "tracking"))
        for folder in _latest_version(spark, out_dir)
    ]
    return next(filter(None, counts), None)


def _publish(
    versioned_folder: VersionedFolder,
    tables: Mapping[str, DataFrame],
    buckets: int | None = None,
) -> str:
    def write_table(name: str, df: DataFrame, path: str) -> None:
        if buckets and name in RECORD_TABLES:
            write_bucketed(df, path, buckets)
        else:
            df.write.parquet(path)

    with versioned_folder.writing() as folder, using_settings(
        versioned_folder.spark, _TIMESTAMP_MICROS_CONF
    ):
        write_tasks = [
            partial(write_table, name, df, table_path(folder, name))
            for name, df in tables.items()
        ]
        run_concurrently(versioned_folder.spark, write_tasks)
    return folder
