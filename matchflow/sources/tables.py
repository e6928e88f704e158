"""Schemas and readers for the tables stored as `<folder>/<name>.parquet`."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from matchflow.buckets import bucket_count, read_bucketed

TEXT = StringType()
LIST = ArrayType(TEXT)
BOOLEAN = BooleanType()
INTEGER = LongType()
TIMESTAMP = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "facilities": _build_schema(
        id=TEXT,
        facility_name=TEXT,
        contact_name=TEXT,
        contact_email=TEXT,
        approved=BOOLEAN,
        region=LIST,
        facility_type=LIST,
        suppress_no_candidates_email=BOOLEAN,
        created_at=TIMESTAMP,
    ),
    "needs": _build_schema(
        id=TEXT,
        facility=LIST,
        time_requested=TEXT,
        practice_area_1=TEXT,
        practice_area_2=TEXT,
        practice_area_3=TEXT,
        needs_met=TEXT,
        created_at=TIMESTAMP,
    ),
    "candidates": _build_schema(
        id=TEXT,
        name=TEXT,
        phone_number=TEXT,
        email_address=TEXT,
        high_priority_health_care_practice=LIST,
        additional_practice_areas=LIST,
        regional_availability=LIST,
        practice_recency=TEXT,
        license_status=TEXT,
        license_number=TEXT,
        out_of_state_license=TEXT,
        certifications=LIST,
        ft_v_pt=TEXT,
        workday_availability=LIST,
        available_on_weekdays=LIST,
        date_available=TEXT,
        notes_about_availability=TEXT,
        covid_comfort=TEXT,
        critical_care_comfort=TEXT,
        retirement_home_availability=TEXT,
        telehealth_availability=TEXT,
        mrc_member=TEXT,
        need_housing=TEXT,
        over_18=TEXT,
        street_address=TEXT,
        city=TEXT,
        zip_code=TEXT,
        state=TEXT,
        interest_and_ability=TEXT,
        hired=TEXT,
        unavailable=TEXT,
        created_at=TIMESTAMP,
    ),
    "candidate_tags": _build_schema(
        id=TEXT, authorized_facilities=LIST, candidates=LIST, created_at=TIMESTAMP
    ),
    "tracking": _build_schema(
        id=TEXT,
        facility=LIST,
        mailing_type=TEXT,
        email_address=TEXT,
        candidates=LIST,
        candidate_count=INTEGER,
        created_at=TIMESTAMP,
    ),
    "record_pages": _build_schema(
        page_no=INTEGER, source_table=TEXT, fetched_at=TIMESTAMP, body=TEXT
    ),
    "flag_updates": _build_schema(
        seq=INTEGER, facility_id=TEXT, suppress=BOOLEAN, updated_at=TIMESTAMP
    ),
    "app_settings": _build_schema(seq=INTEGER, setting_key=TEXT, setting_value=TEXT),
}


class Records(NamedTuple):
    """The five tables of the record store."""

    facilities: DataFrame
    needs: DataFrame
    candidates: DataFrame
    candidate_tags: DataFrame
    tracking: DataFrame


RECORD_TABLES = Records._fields


def table_path(folder: str, name: str) -> str:
    """Return a table's path within `folder`. It may be a single file or a directory of part files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, preserving its bucketing if it has any."""
    path = table_path(folder, name)
    if num_buckets := bucket_count(spark, path):
        return read_bucketed(spark, path, SCHEMAS[name], num_buckets)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_folders(
    spark: SparkSession, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    """Recursively read the Parquet files under `folders`, or return an empty DataFrame if no folders are given."""
    if folders:
        return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .filter("false")
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, folder, name) for name in names]


def read_records(spark: SparkSession, folder: str) -> Records:
    """Read the five tables of the record store."""
    return Records(*read_tables(spark, folder, *RECORD_TABLES))
