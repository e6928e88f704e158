"""Ingestion queries that turn fetched pages, flag updates and settings into clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow import sql_views
from matchflow.analytics import source_profile
from matchflow.analytics.clusters import survivor_report
from matchflow.jobs import refresh, sheets
from matchflow.plans import documents
from matchflow.plans.fetches import with_records_kept
from matchflow.plans.refresh import (
    SUPPRESSION_FLAG,
    classify_merge_outcomes,
    get_latest_flag_updates,
)
from matchflow.plans.supply import is_available
from matchflow.scratch import scratch_folder
from matchflow.sources.pages import deduplicate_pages, parse_pages, valid_records
from matchflow.sources.settings import resolve_settings
from matchflow.sources.tables import read_records, read_table, read_tables


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "record_pages")


def _read_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_records(parse_pages(deduplicate_pages(_read_pages(spark, data_dir))))


def scan_record_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid record in the fetched pages, with its page number and position."""
    field_count = F.size(F.array_distinct(F.map_keys("raw_fields"))).alias(
        "raw_field_count"
    )
    return _read_valid_records(spark, data_dir).select(
        "page_no", "record_pos", "source_table", "id", "created_at", field_count
    )


def quarantine_bad_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid pages and records with a rejection reason so that they can be refetched."""
    output_dir = refresh.quarantine_pages(
        _read_pages(spark, data_dir), scratch_folder(spark)
    )
    return refresh.read_output(spark, output_dir, refresh.QUARANTINE).drop(
        "offending_text"
    )


def normalize_field_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per field of each valid record, with its normalized name and its value as a string."""
    fields = documents.explode_fields(
        documents.normalize_fields(_read_valid_records(spark, data_dir))
    )
    return fields.select(
        "page_no", "record_pos", "field_name", "source_table", "id", "value_text"
    )


def generate_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five-table snapshot of the latest documents from the pages and summarize its contents."""
    output_dir = refresh.generate_database(
        _read_pages(spark, data_dir), scratch_folder(spark)
    )
    return documents.summarize(
        documents.from_snapshot(refresh.read_database(spark, output_dir))
    )


def load_finished_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot from hourly fetches that reached their last page, and return each fetch's outcome."""
    pages = _read_pages(spark, data_dir)
    output_dir = refresh.generate_database(
        pages, scratch_folder(spark), finished_only=True
    )
    fetches = refresh.read_output(spark, output_dir, refresh.FETCHES)
    return with_records_kept(fetches, pages, refresh.read_database(spark, output_dir))


def typed_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fetched candidates into a typed table and return the columns used for matching."""
    output_dir = refresh.load_table(
        _read_pages(spark, data_dir), "candidates", scratch_folder(spark)
    )
    return read_table(spark, output_dir, "candidates").select(
        "id",
        "name",
        "zip_code",
        F.array_join("high_priority_health_care_practice", "|").alias("practices"),
        F.array_join("regional_availability", "|").alias("regions"),
        "retirement_home_availability",
        "hired",
        "unavailable",
        is_available().alias("available"),
    )


def refresh_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched records into the five stored tables and return each row's merge outcome."""
    stored = read_records(spark, data_dir)
    output_dir = refresh.refresh_tables(
        stored, _read_pages(spark, data_dir), scratch_folder(spark)
    )
    return classify_merge_outcomes(
        stored,
        read_records(spark, output_dir),
        refresh.read_output(spark, output_dir, refresh.FETCHED_IDS),
    )


def query_snapshot_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the five tables, register them as SQL views, and query each facility's links and candidates."""
    output_dir = refresh.refresh_tables(
        read_records(spark, data_dir),
        _read_pages(spark, data_dir),
        scratch_folder(spark),
    )
    sql_views.register_snapshot_views(spark, output_dir)
    return spark.sql(sql_views.FACILITY_OVERVIEW_SQL)


def update_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export four tables as flat CSV sheets and return the exported lines."""
    output_dir = sheets.update_sheets(
        _read_pages(spark, data_dir), scratch_folder(spark)
    )
    return sheets.read_lines(spark, output_dir).select(
        "sheet",
        "is_header",
        F.size("cells").alias("cell_count"),
        F.array_join("cells", "|").alias("line"),
    )


def suppression_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending suppression flag updates to the facilities and report which flags changed."""
    facilities, updates = read_tables(spark, data_dir, "facilities", "flag_updates")
    patched = read_table(
        spark,
        refresh.patch_facilities(facilities, updates, scratch_folder(spark)),
        "facilities",
    )
    return (
        patched.join(
            facilities.selectExpr("id", f"{SUPPRESSION_FLAG} AS flag_before"), "id"
        )
        .withColumnRenamed("id", "facility_id")
        .join(get_latest_flag_updates(updates), "facility_id", "left")
        .selectExpr(
            "facility_id",
            SUPPRESSION_FLAG,
            "seq AS applied_seq",
            f"NOT ({SUPPRESSION_FLAG} <=> flag_before) AS changed",
            "facility_name",
            "contact_email",
            "approved",
        )
    )


def merge_duplicate_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sign-ups by person, remap tag and tracking links, and report references to each surviving record."""
    table_names = ("candidates", "candidate_tags", "tracking")
    stored = {name: read_table(spark, data_dir, name) for name in table_names}
    output_dir = refresh.merge_duplicate_signups(stored, scratch_folder(spark))
    removed_signups = refresh.read_output(spark, output_dir, refresh.REMOVED_SIGNUPS)
    return survivor_report(
        *read_tables(spark, output_dir, *table_names), removed_signups
    )


def settings_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one value per setting, with null for any missing setting that the mailings require."""
    return resolve_settings(read_table(spark, data_dir, "app_settings"))


def discover_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each table's columns from its latest records and report how often each is populated."""
    return source_profile.infer_headers(
        documents.get_latest_documents(parse_pages(_read_pages(spark, data_dir)))
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when source fields first appear, change spelling or change type."""
    return source_profile.schema_drift(_read_valid_records(spark, data_dir))


def record_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes between fetches, which the upsert does not preserve."""
    return source_profile.record_change_log(_read_valid_records(spark, data_dir))
