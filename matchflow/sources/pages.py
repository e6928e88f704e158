"""Read and parse pages fetched from the record store: `{"records": [{"id", "fields", "createdTime"}, ...]}`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions import json_values
from matchflow.functions.lists import evaluate_once
from matchflow.functions.text import is_null_or_empty
from matchflow.functions.times import parse_instant

PAGE_SCHEMA = "struct<records: array<string>, offset: string>"
RECORD_SCHEMA = "struct<id: string, fields: map<string, string>, createdTime: string>"

ARRIVAL_ORDER = ["page_no", "record_pos"]
# For pages saved as files, page numbers are unique only within a table.
PAGE_KEY = ["source_table", "page_no"]
ARRIVAL_KEY = ["source_table", *ARRIVAL_ORDER]

# Text reader options for a folder of `<table>/<page number>.json` files.
PAGE_READ_OPTIONS = {
    "wholetext": True,
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.json",
}


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw responses from `<folder>/<table>/<page number>.json` as `record_pages` rows."""
    return files_to_pages(spark.read.text(folder, **PAGE_READ_OPTIONS))


def files_to_pages(files: DataFrame) -> DataFrame:
    """Convert whole-text file rows to `record_pages` rows, skipping files whose name is not a page number."""
    path = F.col("_metadata.file_path")
    path_pattern = r"/([^/]+)/(-?\d+)\.json$"
    return files.select(
        F.regexp_extract(path, path_pattern, 2).try_cast("long").alias("page_no"),
        F.regexp_extract(path, path_pattern, 1).alias("source_table"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    ).dropna(subset=["page_no"])


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by `PAGE_KEY`. Loads can skip this shuffle because they already deduplicate records."""
    return pages.dropDuplicates(PAGE_KEY)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into one row per record, plus one row at position -1 for each invalid page.

    Invalid rows have a `reason` and keep their `offending_text`. Valid rows have `id`, `created_at`
    and `raw_fields`, a map from raw field names to values encoded by `json_values.mark_scalars`.
    """
    # Parsing costs far more than shuffling, so repartition first if there are too few files to use all task slots.
    if len(pages.inputFiles()) < (
        parallelism := pages.sparkSession.sparkContext.defaultParallelism
    ):
        pages = pages.repartition(parallelism)
    text = F.col("text")
    is_object = F.isnull("page_fault") & text.startswith("{")
    records = (
        _explode_pages(pages)
        .withColumn(
            "record", evaluate_once(F.from_json(F.when(is_object, text), RECORD_SCHEMA))
        )
        .withColumn("id", json_values.as_string(F.col("record.id")))
        .withColumn("created_text", json_values.as_string(F.col("record.createdTime")))
    )
    is_invalid_page = F.isnotnull("page_fault")
    record_error = F.when(is_null_or_empty("id"), "no_id").when(
        F.isnull("record.fields"), "no_fields"
    )
    return records.select(
        "page_no",
        F.when(is_invalid_page, -1).otherwise(F.col("place")).alias("record_pos"),
        "source_table",
        "fetched_at",
        "id",
        parse_instant(F.col("created_text")).alias("created_at"),
        F.col("record.fields").alias("raw_fields"),
        F.coalesce("page_fault", record_error).alias("reason"),
        F.when(is_invalid_page, text)
        .when(record_error.isNotNull(), json_values.as_json(text))
        .alias("offending_text"),
    )


def valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records from `parse_pages`."""
    return parsed.filter("reason IS NULL").drop("reason", "offending_text")


def quarantined_records(parsed: DataFrame) -> DataFrame:
    """Return the deduplicated invalid pages and records from `parse_pages`, with the columns needed to refetch them."""
    return (
        parsed.filter("reason IS NOT NULL")
        .drop("id", "created_at", "raw_fields")
        .dropDuplicates(ARRIVAL_KEY)
    )


def summarize_pages(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return one row per page, with its `fault` if invalid, or else its `valid_records` and `invalid_records` counts."""
    is_record = F.col("record_pos") >= 0
    counts = (
        parsed.select(*ARRIVAL_KEY, "reason")
        .distinct()
        .groupBy(*PAGE_KEY)
        .agg(
            F.max(F.when(~is_record, F.col("reason"))).alias("fault"),
            F.count_if(F.isnull("reason")).alias("valid_records"),
            F.count_if(is_record & F.isnotnull("reason")).alias("invalid_records"),
        )
    )
    return (
        deduplicate_pages(pages.select(*PAGE_KEY, "fetched_at"))
        .join(counts, PAGE_KEY, "left")
        .fillna(0)
    )


def extract_page_cursors(pages: DataFrame) -> DataFrame:
    """Return each page's pagination `cursor`, which is null if the page is invalid or has no next page."""
    cursor = F.when(
        F.isnull("page_fault"),
        F.nullif(json_values.as_string(F.col("page.offset")), F.lit("")),
    )
    return _parse_page_bodies(pages).select(*PAGE_KEY, cursor.alias("cursor"))


def _explode_pages(pages: DataFrame) -> DataFrame:
    """Explode records into position (`place`) and encoded `text`. An invalid page yields its `page_fault` and body."""
    record_texts = F.coalesce("page.records", F.array("body"))
    return _parse_page_bodies(pages).select(
        "*", F.posexplode(record_texts).alias("place", "text")
    )


def _parse_page_bodies(pages: DataFrame) -> DataFrame:
    # `from_json` ignores trailing content, so wrap the body in an array and append a sentinel. The sentinel
    # is parsed as the second element only if the body is exactly one complete JSON value.
    sentinel = F.hex(F.xxhash64("body"))
    wrapped_body = F.concat(
        F.lit("["), json_values.mark_scalars("body"), F.lit(',"'), sentinel, F.lit('"]')
    )
    page_json = F.get("values", 0)
    page_error = (
        F.when(F.isnull("body"), "no_body")
        .when(F.isnull("page"), "bad_json")
        .when(F.isnull("page.records"), "no_records")
    )
    return (
        pages.withColumn(
            "values",
            evaluate_once(
                F.from_json(
                    wrapped_body, "array<string>", json_values.STRICT_JSON_OPTIONS
                )
            ),
        )
        .withColumn(
            "is_object", (F.get("values", 1) == sentinel) & page_json.startswith("{")
        )
        .withColumn(
            "page",
            evaluate_once(
                F.from_json(F.when(F.col("is_object"), page_json), PAGE_SCHEMA)
            ),
        )
        .withColumn("page_fault", page_error)
    )
