"""Plan each mailing's action per facility, and build the records that the candidate mailing writes afterwards.

Recipients are validated before anything is written, so a facility with invalid details causes no side
effects and never blocks the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.lists import members
from matchflow.functions.text import fold, is_null_or_empty
from matchflow.operators.sieve import split_by_key_bitmap
from matchflow.options import RunOptions
from matchflow.plans.history import LIST_MAILING_TYPE

CANDIDATE_LISTS = "candidate_lists"
NEEDS_REQUESTS = "needs_requests"


def _validate(facilities: DataFrame, message_due: Column) -> DataFrame:
    reason = (
        F.when(is_null_or_empty("contact_email"), "no_email")
        .when(F.isnull("facility_name"), "no_facility_name")
        .when(F.isnull("contact_name") & message_due, "no_contact_name")
    )
    status = (
        F.when(F.isnull("reason"), "handled")
        .when(F.col("reason") == "no_email", "skipped")
        .otherwise("rejected")
    )
    return facilities.withColumn("reason", reason).withColumn("status", status)


def decide_list_action(has_candidates: Column, is_suppressed: Column) -> Column:
    """Apply the notify-once rule: send the list if there are candidates, otherwise one notice until the next list."""
    return (
        F.when(has_candidates, "candidate_list")
        .when(is_suppressed, "suppressed")
        .otherwise("no_candidates")
    )


def plan_candidate_lists(counted: DataFrame) -> DataFrame:
    """Plan the candidate mailing from demand rows that include `match_count`.

    Adds `status`, `reason`, `action`, `tracked_email` and `flag_after`.
    """
    has_candidates = F.col("match_count") > 0
    intended_action = decide_list_action(has_candidates, F.col("flag_before"))
    is_valid = F.isnull("reason")
    return _validate(counted, message_due=intended_action != "suppressed").withColumns(
        {
            "action": F.when(is_valid, intended_action).otherwise(F.col("status")),
            "tracked_email": F.when(is_valid, fold("contact_email")),
            "flag_after": F.when(is_valid, ~has_candidates).otherwise(
                F.col("flag_before")
            ),
        }
    )


def filter_facilities_by_outcomes(
    outcomes: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Return the facilities that appear in `outcomes`."""
    return facilities.join(outcomes.selectExpr("facility_id AS id"), "id", "left_semi")


def prefilter_needs_by_outcomes(outcomes: DataFrame, needs: DataFrame) -> DataFrame:
    """Return the needs of the facilities in `outcomes`, plus a few false positives, with one facility per row."""
    exploded = needs.withColumn("facility_id", F.explode(members("facility")))
    prefiltered = split_by_key_bitmap(exploded, outcomes, "facility_id").suspects
    return prefiltered.withColumn("facility", F.array("facility_id")).drop(
        "facility_id"
    )


def plan_retries(counted: DataFrame, failed: DataFrame) -> DataFrame:
    """Run `plan_candidate_lists` for the facilities in `failed`. `counted` must also include `staff_edit`.

    A failed notice has already been logged and has set the suppression flag. The retry therefore ignores
    the flag, unless staff have edited it since, and does not log the empty mailing again.
    """
    retries = counted.join(
        failed.selectExpr("facility_id", "action = 'no_candidates' AS notice_owed"),
        "facility_id",
    )
    unsuppressed = retries.withColumn(
        "flag_before",
        F.expr("if(notice_owed AND staff_edit IS NULL, false, flag_before)"),
    )
    tracked_email = F.expr("if(notice_owed AND match_count = 0, NULL, tracked_email)")
    return (
        plan_candidate_lists(unsuppressed)
        .withColumn("tracked_email", tracked_email)
        .drop("notice_owed")
    )


def plan_needs_requests(facilities: DataFrame) -> DataFrame:
    """Return all approved facilities, with or without unmet needs, adding `status`, `reason` and `action`."""
    approved = facilities.filter("approved").withColumnRenamed("id", "facility_id")
    action = F.when(F.isnull("reason"), "sent").otherwise(F.col("status"))
    return _validate(approved, message_due=F.lit(True)).withColumn("action", action)


def filter_mailed_matches(plan: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the matches of the facilities that receive a candidate list."""
    return matches.join(
        plan.filter("action = 'candidate_list'"), "facility_id", "left_semi"
    )


def mark_failures(plan: DataFrame, failures: DataFrame) -> DataFrame:
    """Mark facilities that have a `failed_step` as 'failed', using `error` as the reason.

    Steps completed before the failure are not rolled back. A list clears the flag first and is logged last,
    so a failed list is not logged; a notice is logged and flagged before it is sent.
    """
    is_failed = F.isnotnull("failed_step")
    updates = {
        "status": F.when(is_failed, "failed").otherwise(F.col("status")),
        "reason": F.coalesce("error", "reason"),
    }
    if "tracked_email" in plan.columns:
        updates["tracked_email"] = F.when(
            ~is_failed | (F.col("action") != "candidate_list"), F.col("tracked_email")
        )
    return plan.join(failures, "facility_id", "left").withColumns(updates).drop("error")


def tracking_id(options: RunOptions) -> Column:
    """Build the tracking row id from the run id and `facility_id`."""
    return F.concat(F.lit(f"run-{options.run_id}-"), "facility_id")


def build_tracking_rows(
    plan: DataFrame, matches: DataFrame, options: RunOptions
) -> DataFrame:
    """Build one tracking row per facility with a `tracked_email`, listing all the candidates sent to it."""
    candidate_lists = matches.groupBy("facility_id").agg(
        F.sort_array(F.collect_list("candidate_id")).alias("candidates")
    )
    candidates = F.coalesce("candidates", F.array())
    return (
        plan.filter("tracked_email IS NOT NULL")
        .join(candidate_lists.hint("merge"), "facility_id", "left")
        .select(
            tracking_id(options).alias("id"),
            F.array("facility_id").alias("facility"),
            F.lit(LIST_MAILING_TYPE).alias("mailing_type"),
            F.col("tracked_email").alias("email_address"),
            candidates.alias("candidates"),
            F.size(candidates).cast("long").alias("candidate_count"),
            F.lit(options.run_at).alias("created_at"),
        )
    )


def build_store_requests(plan: DataFrame, tracking_rows: DataFrame) -> DataFrame:
    """Build a run's record store write requests from its plan and tracking rows, sequenced per facility.

    A list clears the flag and is then logged. A notice is logged and then sets the flag. A suppressed notice is only logged.
    """
    has_list = F.col("action") == "candidate_list"
    # The aliases are the record store's field names.
    flag_fields = F.struct((~has_list).alias("Suppress No Candidates Email"))
    tracking_fields = F.struct(
        F.col("facility").alias("Facility"),
        F.col("mailing_type").alias("Mailing Type"),
        F.col("email_address").alias("Email Address"),
        F.col("candidates").alias("Candidates"),
        F.col("candidate_count").alias("Count"),
    )
    updates = plan.filter("action IN ('candidate_list', 'no_candidates')").select(
        "facility_id",
        F.when(has_list, 1).otherwise(2).alias("request_no"),
        F.lit("update").alias("operation"),
        F.lit("facilities").alias("target_table"),
        F.col("facility_id").alias("record_id"),
        (~has_list).alias("flag_value"),
        F.lit(None).cast("long").alias("candidate_count"),
        F.to_json(flag_fields).alias("fields_json"),
    )
    inserts = tracking_rows.select(
        F.get("facility", 0).alias("facility_id"),
        F.when(F.col("candidate_count") > 0, 2).otherwise(1).alias("request_no"),
        F.lit("insert").alias("operation"),
        F.lit("tracking").alias("target_table"),
        "candidate_count",
        F.to_json(tracking_fields).alias("fields_json"),
    )
    return updates.unionByName(inserts, allowMissingColumns=True)
