"""Mailing history: which candidates have been sent to which facilities, according to the tracking log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.lists import members
from matchflow.operators.heavy_hitters import find_hot_keys, sketch_keys
from matchflow.operators.lookup import lookup
from matchflow.operators.pairs import split_into_tiles
from matchflow.operators.sieve import split_by_key_bitmap
from matchflow.scratch import materialize
from matchflow.session import shuffle_partitions

LIST_MAILING_TYPE = "Candidate List"
MAILING_ORDER = ["created_at", "tracking_id"]
# Below this row count, reading the log in two parts costs more than it saves.
LONG_LOG_ROWS = 200_000

_OLDER_MAILINGS_FRACTION = 0.95
_FEW_FACILITIES_THRESHOLD = 8
_ID_HASH_BUCKETS = 2**22


def filter_list_mailings(tracking: DataFrame) -> DataFrame:
    """Return the rows logged by the candidate mailing, excluding manual sends and follow-ups."""
    return tracking.filter(F.col("mailing_type") == LIST_MAILING_TYPE)


def mailings(tracking: DataFrame) -> DataFrame:
    """Return one row per tracking row and linked facility id. Duplicate tracking rows are preserved."""
    return tracking.withColumnRenamed("id", "tracking_id").withColumn(
        "facility_id", F.explode(members("facility"))
    )


def explode_sends(tracking: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """Return one row per `mailings` row and non-null candidate id, including duplicates.

    If `of` is given, filter to its distinct `facility_id` values before exploding the candidate arrays.
    Rows with many facilities are split into tiles first, so that no task cross-joins two large arrays.
    """
    is_wide = F.size("facility") > _FEW_FACILITIES_THRESHOLD
    wide_rows = tracking.filter(is_wide)
    tiled = _tile_wide_rows(tracking, is_wide)
    if of is None:
        mailings_df = mailings(
            tiled if tracking.isStreaming or not wide_rows.isEmpty() else tracking
        )
    else:
        # A single scan of the narrow `facility` column detects both hot keys and wide rows.
        hot_keys = find_hot_keys(
            sketch_keys(mailings(tracking), ["facility_id"], has_wide=is_wide)
        )
        target_facilities = of.select("facility_id", F.lit(True).alias("_wanted"))
        mailings_df = mailings(tiled if hot_keys.peaks["has_wide"] else tracking)
        mailings_df = (
            lookup(mailings_df, target_facilities, ["facility_id"], busy=hot_keys)
            .filter("_wanted")
            .drop("_wanted")
        )
    return _explode_candidates(mailings_df)


def split_sends_by_age(
    tracking: DataFrame, of: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the exploded sends as `(recent, older)`. For a small log, return `(all sends, None)`.

    The results cover every `facility_id` in `of`, plus a few false positives. Older rows are not repartitioned.
    """
    spark = tracking.sparkSession
    is_wide = F.size("facility") > _FEW_FACILITIES_THRESHOLD
    logged_at = (
        F.col("created_at") if "created_at" in tracking.columns else F.lit(None)
    ).try_cast("timestamp")
    cutoff_expr = F.percentile_approx(
        F.unix_seconds(logged_at), _OLDER_MAILINGS_FRACTION, 200
    )
    n_rows, has_wide, cutoff = tracking.agg(
        F.count("*"), F.bool_or(is_wide), cutoff_expr
    ).first()
    mailings_df = split_by_key_bitmap(
        mailings(_tile_wide_rows(tracking, is_wide) if has_wide else tracking),
        of,
        "facility_id",
    ).suspects
    if n_rows < LONG_LOG_ROWS or cutoff is None:
        return _explode_candidates(mailings_df), None
    is_recent = logged_at >= F.timestamp_seconds(F.lit(cutoff))
    # Recent mailings are in few files, so repartition them. `_task` caps each key's group at one input partition.
    recent = mailings_df.filter(is_recent).select(
        "facility_id", "candidates", F.spark_partition_id().alias("_task")
    )
    repartitioned = recent.repartition(
        shuffle_partitions(spark), "facility_id", "_task"
    )
    return _explode_candidates(repartitioned), _explode_candidates(
        mailings_df.filter(~is_recent | logged_at.isNull())
    )


def _tile_wide_rows(tracking: DataFrame, is_wide: Column) -> DataFrame:
    wide_rows = tracking.filter(is_wide).withColumn("facility", members("facility"))
    return tracking.filter(~is_wide).union(
        split_into_tiles(wide_rows, "facility", "candidates")
    )


def _explode_candidates(mailings_df: DataFrame) -> DataFrame:
    return mailings_df.withColumn("candidate_id", F.explode("candidates")).filter(
        "candidate_id IS NOT NULL"
    )


def get_sent_pairs(tracking: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """Return the distinct facility-candidate pairs from `explode_sends`, regardless of mailing type or age."""
    return explode_sends(tracking, of).select("facility_id", "candidate_id").distinct()


def deduplicate_tracking(tracking: DataFrame) -> DataFrame:
    """Deduplicate by id. After an id-only scan, only possible duplicates are shuffled with their arrays.

    Duplicate ids are tracked by hash bucket, which bounds the broadcast size. Collisions only affect performance.
    """
    bucket = F.pmod(F.xxhash64("id"), F.lit(_ID_HASH_BUCKETS))
    duplicate_buckets = (
        tracking.groupBy("id")
        .count()
        .filter("count > 1")
        .select(bucket.alias("_slot"))
        .distinct()
    )
    broadcast_buckets = F.broadcast(materialize(duplicate_buckets))
    unique_rows, possible_duplicates = (
        tracking.join(broadcast_buckets, bucket == F.col("_slot"), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(possible_duplicates.dropDuplicates(["id"]))


def deduplicate_listings(tracking: DataFrame) -> DataFrame:
    """Deduplicate tracking rows by id and remove duplicates from each `candidates` array."""
    return tracking.dropDuplicates(["id"]).withColumn(
        "candidates", members("candidates")
    )


def pairs_to_tracking(pairs: DataFrame) -> DataFrame:
    """Convert sent pairs to tracking rows with only the id and the two link columns, which is all a run reads."""
    link_exprs = ["array(facility_id) AS facility", "array(candidate_id) AS candidates"]
    return pairs.selectExpr(
        "to_json(array(facility_id, candidate_id)) AS id", *link_exprs
    )


def filter_known_facilities(df: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return the rows whose `facility_id` exists in the facilities table."""
    return df.join(
        facilities.select(F.col("id").alias("facility_id")), "facility_id", "left_semi"
    )


def send_history(facilities: DataFrame, tracking: DataFrame) -> DataFrame:
    """Return the send count and the first and last send times per existing facility and candidate."""
    pairs = (
        explode_sends(deduplicate_listings(tracking))
        .groupBy("facility_id", "candidate_id")
        .agg(
            F.count("*").alias("times_sent"),
            F.min("created_at").alias("first_sent_at"),
            F.max("created_at").alias("last_sent_at"),
        )
    )
    return filter_known_facilities(pairs, facilities)
