"""Mailing log reports on facilities, mailed lists and listed candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.functions.lists import count_non_null, match_keys, members
from matchflow.functions.times import MICROS_PER_HOUR, week_start
from matchflow.operators import running
from matchflow.operators.lookup import lookup
from matchflow.operators.median import exact_median
from matchflow.plans.history import (
    MAILING_ORDER,
    filter_list_mailings,
    mailings,
    deduplicate_tracking,
)
from matchflow.plans.mailing import decide_list_action
from matchflow.plans.supply import is_available
from matchflow.scratch import materialize, release
from matchflow.session import using_small_tasks


def logged_list_mailings(tracking: DataFrame) -> DataFrame:
    """Return each facility's list mailings with a candidate count, flagging non-empty ones. Duplicates are kept."""
    with_counts = filter_list_mailings(tracking).dropna(subset=["candidate_count"])
    return mailings(with_counts).selectExpr(
        "facility_id", *MAILING_ORDER, "candidate_count > 0 AS had_any"
    )


def distinct_list_mailings(tracking: DataFrame) -> DataFrame:
    """Return `logged_list_mailings` with duplicate rows removed."""
    return logged_list_mailings(tracking).distinct()


def notify_once(list_mailings: DataFrame) -> DataFrame:
    """Add `run_no` and the notify-once `action` to `distinct_list_mailings` rows, starting from an unset flag."""
    aggregates = {
        "earlier": running.row_count(),
        "previous": running.running_max(F.struct(*MAILING_ORDER, "had_any")),
    }
    return running.with_running_aggregates(
        list_mailings, ["facility_id"], MAILING_ORDER, **aggregates
    ).select(
        *list_mailings.columns,
        (F.col("earlier") + 1).alias("run_no"),
        decide_list_action(F.col("had_any"), ~F.col("previous.had_any")).alias(
            "action"
        ),
    )


def list_turnover(tracking: DataFrame) -> DataFrame:
    """Compare each mailed list with the facility's previous list and with all of its earlier lists."""
    mailed_lists = mailings(
        deduplicate_tracking(filter_list_mailings(tracking))
    ).select("facility_id", *MAILING_ORDER, members("candidates").alias("listed"))
    aggregates = {
        "place": running.row_count(),
        "previous": running.running_max(F.struct(*MAILING_ORDER, "listed")),
    }
    list_diffs = materialize(
        running.with_running_aggregates(
            mailed_lists, ["facility_id"], MAILING_ORDER, **aggregates
        )
        .withColumn("before", F.coalesce("previous.listed", F.array()))
        .withColumn("kept", F.size(F.array_intersect("listed", "before")).cast("long"))
        .selectExpr(
            "facility_id",
            "place",
            "listed",
            "tracking_id",
            "previous.tracking_id AS previous_tracking_id",
            "kept",
            "size(listed) - kept AS added",
            "size(before) - kept AS dropped",
        )
    )
    first_time_counts = (
        list_diffs.withColumn("candidate_id", F.explode("listed"))
        .groupBy("facility_id", "candidate_id")
        .agg(F.min("place").alias("place"))
        .groupBy("facility_id", "place")
        .agg(F.count("*").alias("first_time"))
    )
    return (
        list_diffs.join(first_time_counts, ["facility_id", "place"], "left")
        .fillna(0, ["first_time"])
        .drop("place", "listed")
    )


def volume_rollup(facilities: DataFrame, tracking: DataFrame) -> DataFrame:
    """Count distinct mailings, facilities and candidates by region and week, with all subtotals."""
    region_keys = match_keys("region")
    facility_regions = facilities.select(
        F.col("id").alias("facility_id"),
        F.when(F.size(region_keys) > 0, region_keys)
        .otherwise(F.lit(["(none)"]))
        .alias("regions"),
    )
    weekly_mailings = mailings(tracking).withColumn("week", week_start("created_at"))
    # Unpivot the ids into one column so that a single distinct count serves all three measures.
    unpivoted_ids = (
        weekly_mailings.selectExpr(
            "facility_id", "week", "'mailing' AS unit", "tracking_id AS id"
        )
        .union(
            weekly_mailings.selectExpr(
                "facility_id", "week", "'facility'", "facility_id"
            )
        )
        .union(
            weekly_mailings.selectExpr(
                "facility_id", "week", "'candidate'", "explode(candidates)"
            )
        )
        .dropna(subset=["id"])
        .distinct()
    )
    grouping_levels = F.expr("""stack(4,
            'region_week', region, string(week),
            'region', region, '(all)',
            'week', '(all)', string(week),
            'total', '(all)', '(all)'
        ) AS (grouping_level, region_key, week_start)""")
    measures = {
        "mailings": "mailing",
        "facilities_served": "facility",
        "candidates_reached": "candidate",
    }
    n_rows = (
        weekly_mailings.select(F.sum(count_non_null("candidates") + 2)).first()[0] or 0
    )
    # Use small tasks to limit memory: each exploded id fans out to one row per region and grouping level.
    with using_small_tasks(tracking.sparkSession, n_rows):
        unpivoted_ids = materialize(unpivoted_ids)
        totals = materialize(
            lookup(unpivoted_ids, facility_regions, ["facility_id"])
            .withColumn("region", F.explode("regions"))
            .select(grouping_levels, "unit", "id")
            .distinct()
            .groupBy("grouping_level", "region_key", "week_start")
            .agg(
                *[
                    F.count_if(F.col("unit") == unit).alias(name)
                    for name, unit in measures.items()
                ]
            )
        )
    release(unpivoted_ids)
    return totals


def signup_cohort_funnel(candidates: DataFrame, tracking: DataFrame) -> DataFrame:
    """Count mailed and hired candidates per weekly sign-up cohort, with the median time to first mailing."""
    signups = candidates.select(
        "id", "created_at", "hired", is_available().alias("available")
    )
    wait_micros = F.unix_micros("sent_at") - F.unix_micros("created_at")
    cohort_members = materialize(
        _with_first_mailing(signups, tracking).withColumns(
            {"week_start": week_start("created_at"), "wait": wait_micros}
        )
    )
    cohorts = cohort_members.groupBy("week_start").agg(
        F.count("*").alias("signed_up"),
        F.count("wait").alias("sent"),
        F.count("hired").alias("hired"),
        F.count_if(F.isnotnull("wait") & F.isnotnull("hired")).alias("sent_and_hired"),
        F.count_if("available").alias("still_available"),
    )
    return (
        cohorts.join(
            exact_median(cohort_members, ["week_start"], "wait"), "week_start", "left"
        )
        .withColumn("median_hours_to_send", F.col("median") / MICROS_PER_HOUR)
        .drop("median")
    )


def _with_first_mailing(signups: DataFrame, tracking: DataFrame) -> DataFrame:
    """Add `sent_at`, the time of the first mailing that lists a candidate at or after their sign-up.

    This is nearly always the candidate's earliest mailing, which an aggregation finds. The row-level
    join on listings is only needed for candidates whose earliest mailing predates their sign-up.
    """
    listings = tracking.select(
        F.explode("candidates").alias("id"), F.col("created_at").alias("listed_at")
    )
    first_sent_at = F.min("listed_at").alias("sent_at")
    with_sent_at = materialize(
        signups.join(listings.groupBy("id").agg(first_sent_at), "id", "left")
    )
    mailed_before_signup = materialize(
        with_sent_at.filter("sent_at < created_at").drop("sent_at")
    )
    valid_listings = materialize(
        listings.join(mailed_before_signup, "id")
        .filter("listed_at >= created_at")
        .select(*listings.columns)
    )
    corrected = mailed_before_signup.join(
        valid_listings.groupBy("id").agg(first_sent_at), "id", "left"
    )
    return with_sent_at.filter("sent_at IS NULL OR sent_at >= created_at").unionByName(
        corrected
    )


def approx_weekly_reach(tracking: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of listed candidates, with about 1% error by default."""
    weekly_tracking = tracking.withColumn("week_start", week_start("created_at"))
    sketches = materialize(
        weekly_tracking.select(
            "week_start", F.explode_outer("candidates").alias("candidate_id")
        )
        .groupBy("week_start")
        .agg(
            F.hll_sketch_agg(
                F.when(F.isnotnull("candidate_id"), F.xxhash64("candidate_id")),
                precision,
            ).alias("ids")
        )
    )
    last_week = F.lit(sketches.agg(F.max("week_start")).first()[0]).cast("date")
    reach = (
        sketches.withColumn(
            "week_start",
            F.explode(F.sequence("week_start", last_week, F.expr("INTERVAL 7 DAYS"))),
        )
        .groupBy("week_start")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("cumulative_candidates")
        )
        .join(sketches, "week_start")
        .select(
            "week_start",
            F.hll_sketch_estimate("ids").alias("weekly_candidates"),
            "cumulative_candidates",
        )
    )
    return (
        weekly_tracking.groupBy("week_start")
        .agg(F.count_distinct("id").alias("mailings"))
        .join(reach, "week_start")
    )


def approx_list_size_quantiles(tracking: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the p50, p90 and p99 list size per week, with a rank error of at most 1/`accuracy`."""
    list_size = F.size(members("candidates")).cast("long")
    return (
        filter_list_mailings(tracking)
        .select(
            "id", week_start("created_at").alias("week_start"), list_size.alias("size")
        )
        .distinct()
        .groupBy("week_start")
        .agg(
            F.count("*").alias("mailings"),
            F.max("size").alias("max_size"),
            F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy).alias("at"),
        )
        .selectExpr(
            "week_start",
            "mailings",
            "max_size",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )


def most_circulated_candidates(
    tracking: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return the candidates listed in at least `min_share` of all mailings, with exact counts.

    A first pass counts with duplicates, which gives an upper bound without shuffling the lists. The
    distinct count then runs only on the few potential heavy hitters that pass this prefilter.
    """
    total_mailings = tracking.select("id").distinct().count()
    listings = tracking.select("id", F.explode("candidates").alias("candidate_id"))
    potential_heavy_hitters = (
        listings.groupBy("candidate_id")
        .count()
        .filter(F.try_divide("count", F.lit(total_mailings)) >= min_share)
    )
    return (
        listings.join(materialize(potential_heavy_hitters), "candidate_id", "left_semi")
        .groupBy("candidate_id")
        .agg(F.count_distinct("id").alias("estimated_mailings"))
        .withColumn("total_mailings", F.lit(total_mailings).cast("long"))
        .filter(F.try_divide("estimated_mailings", "total_mailings") >= min_share)
    )
