"""Resolve the download links in sent messages to report files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchflow.jobs.runs import list_finished_runs
from matchflow.plans.mailing import CANDIDATE_LISTS
from matchflow.sources.tables import read_folders

_MANIFEST_ENTRY_SCHEMA = (
    "download_url string, object_key string, expires_at timestamp, location string"
)


def resolve_links(links: DataFrame, out_dir: str, as_of: datetime) -> DataFrame:
    """Look up each row's `download_url` in the manifests of the mailings sent from `out_dir`.

    Adds `object_key`, `expires_at`, the `location` of the linked file, and `refusal`. A rejected link has a null
    location and a `refusal` of 'unknown' (not in any manifest) or 'expired' (`expires_at` <= `as_of`).
    """
    if as_of.tzinfo is None:
        raise ValueError("the time needs a time zone")
    spark = links.sparkSession
    runs = list_finished_runs(spark, out_dir, CANDIDATE_LISTS).values()
    manifest_paths = [f"{run.folder}/manifest" for run in runs if run.has("manifest")]
    refusal_reason = F.when(F.isnull("location"), "unknown").when(
        F.col("expires_at") <= as_of, "expired"
    )
    return (
        links.join(
            read_folders(
                spark, StructType.fromDDL(_MANIFEST_ENTRY_SCHEMA), manifest_paths
            ),
            "download_url",
            "left",
        )
        .withColumn("refusal", refusal_reason)
        .withColumn("location", F.when(F.isnull("refusal"), F.col("location")))
    )
