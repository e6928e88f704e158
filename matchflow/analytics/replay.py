"""Reconciles the matching logic with the mailing log by recomputing each past list from point-in-time records.

The recomputed lists are never materialized. Each logged id is tested against its mailing's criteria. The
length of a recomputed list is a running count: mailings with the same criteria share one timeline, on
which every match appears once, at the timestamp when it takes effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from matchflow.functions.lists import members
from matchflow.operators import running
from matchflow.operators.heavy_hitters import find_hot_keys, sketch_keys
from matchflow.operators.lookup import lookup
from matchflow.operators.pairs import tiled_join
from matchflow.plans.demand import (
    PRACTICE_AREAS,
    REQUEST_ORDER,
    build_demand_from_requests,
    explode_requests,
)
from matchflow.plans.history import filter_list_mailings, mailings, explode_sends
from matchflow.plans.matching import (
    RULE_VIOLATIONS,
    PAIR_KEY,
    is_rule_match,
    rule_matches,
    tag_grants_with_timestamp,
)
from matchflow.plans.supply import OFFER_COLUMNS, candidate_supply
from matchflow.scratch import materialize, materialize_concurrently
from matchflow.session import SMALL_TASK_ROWS, run_concurrently, shuffle_partitions
from matchflow.sources.tables import Records

MAILINGS_PER_PIECE = 2000

_MAILING_KEYS = ["tracking_id", "facility_id"]
_SALTED_KEYS = ["facility_id", "piece"]
_CRITERIA_COLUMNS = ["regions", "practices", "nursing_home_only"]
_VERDICT_COLUMNS = ["agreed", "unknown_ids", "now_unavailable", "unexplained"]


def replay_mailings(records: Records) -> DataFrame:
    """Compare each logged list with the recomputed one, per existing facility, using the request active at the time.

    `agreed` counts ids on both lists and `omitted` those only on the recomputed list. Ids found only in the log
    count as `unknown_ids`, as `now_unavailable` if only their undated markers exclude them, or as `unexplained`.
    """
    mailing_log = filter_list_mailings(records.tracking)
    supply = candidate_supply(records.candidates).select(
        "candidate_id", "signed_up_at", *OFFER_COLUMNS
    )
    mailing_demand, tag_grants = materialize_concurrently(
        _demand_at_each_mailing(records, mailing_log),
        tag_grants_with_timestamp(records.candidate_tags),
    )
    timelines = materialize(_build_timelines(mailing_demand))
    steps = [
        lambda: _classify_logged_ids(
            mailing_log, mailing_demand, timelines, supply, tag_grants
        ),
        lambda: _replayed_list_lengths(
            mailing_demand.filter("unmet"),
            timelines.filter("unmet"),
            supply,
            tag_grants,
        ),
    ]
    verdict_counts, list_lengths = run_concurrently(mailing_log.sparkSession, steps)
    return (
        verdict_counts.join(list_lengths, _MAILING_KEYS, "left")
        .fillna(0, ["replayed", *_VERDICT_COLUMNS])
        .selectExpr(
            *_MAILING_KEYS,
            "need_id",
            "agreed",
            "replayed - agreed AS omitted",
            *_VERDICT_COLUMNS[1:],
        )
    )


def _demand_at_each_mailing(records: Records, mailing_log: DataFrame) -> DataFrame:
    """Return one demand row per mailing, built from the latest request created before it."""
    request = F.struct(*REQUEST_ORDER, "unmet", *PRACTICE_AREAS).alias("request")
    requests = explode_requests(records.needs).select(
        "facility_id", "created_at", request
    )
    events = requests.unionByName(
        mailings(mailing_log).select(*_MAILING_KEYS, "created_at").distinct(),
        allowMissingColumns=True,
    )
    keyed_events = events.selectExpr(
        "*",
        "isnotnull(request) AS is_request",
        "coalesce(tracking_id, request.need_id) AS id",
    )
    latest_request = running.running_max(F.col("request"))
    with_latest = running.with_running_aggregates(
        keyed_events,
        ["facility_id"],
        ["created_at", "is_request", "id"],
        latest=latest_request,
    )
    mailing_requests = with_latest.filter("NOT is_request").selectExpr(
        *_MAILING_KEYS, "created_at AS sent_at", "latest.*"
    )
    demand = build_demand_from_requests(
        records.facilities, mailing_requests, keep=["tracking_id", "sent_at"]
    )
    return demand.select(
        *_MAILING_KEYS,
        "sent_at",
        "need_id",
        "unmet",
        *_CRITERIA_COLUMNS,
        _timeline_key(),
    )


def _timeline_key() -> Column:
    return F.to_json(
        F.struct("facility_id", F.sort_array("practices").alias("practices"))
    ).alias("timeline")


def _build_timelines(mailing_demand: DataFrame) -> DataFrame:
    """Return the criteria, time `span` and number of `mailings` for each timeline and value of `unmet`."""
    return (
        mailing_demand.withColumn("practices", F.sort_array("practices"))
        .groupBy("facility_id", "practices", "unmet")
        .agg(
            *[F.first(name).alias(name) for name in ("regions", "nursing_home_only")],
            F.struct(
                F.min("sent_at").alias("start"), F.max("sent_at").alias("stop")
            ).alias("span"),
            F.count("*").alias("mailings"),
        )
        .select("*", _timeline_key())
    )


def _replayed_list_lengths(
    mailing_demand: DataFrame,
    timelines: DataFrame,
    supply: DataFrame,
    tag_grants: DataFrame,
) -> DataFrame:
    """Count the candidates that each mailing would have listed, as `replayed`."""
    timeline_demand = timelines.selectExpr(
        "timeline AS facility_id", *_CRITERIA_COLUMNS, "practices AS slots", "span"
    )
    rule_events = rule_matches(timeline_demand, supply).selectExpr(
        "facility_id AS timeline", "span", "signed_up_at AS at"
    )
    tagged_supply = materialize(lookup(tag_grants, supply, ["candidate_id"]))
    tag_events = (
        tiled_join(
            timelines, tagged_supply, ["facility_id"], ["timeline"], ["candidate_id"]
        )
        .filter(~is_rule_match())
        .selectExpr("timeline", "span", "greatest(signed_up_at, tagged_at) AS at")
    )
    # Matches before a timeline's first mailing count toward all of its mailings; those after its last count toward none.
    increments = (
        rule_events.union(tag_events)
        .filter("coalesce(at < span.stop, true)")
        .groupBy("timeline", F.expr("if(at < span.start, NULL, at)").alias("at"))
        .agg(F.count("*").alias("gain"))
    )
    events = increments.unionByName(
        mailing_demand.selectExpr("timeline", "sent_at AS at", *_MAILING_KEYS),
        allowMissingColumns=True,
    )
    # Mailing rows have a null `gain`, so they sort before matches with the same timestamp.
    sort_keys = ["at", "gain", "tracking_id"]
    running_totals = running.with_running_aggregates(
        events, ["timeline"], sort_keys, replayed=running.total(F.col("gain"))
    )
    return running_totals.filter("gain IS NULL").select(*_MAILING_KEYS, "replayed")


def _classify_logged_ids(
    mailing_log: DataFrame,
    mailing_demand: DataFrame,
    timelines: DataFrame,
    supply: DataFrame,
    tag_grants: DataFrame,
) -> DataFrame:
    """Return each mailing in `mailing_demand` with its `need_id` and the count of logged ids per verdict.

    A facility is sent the same candidates repeatedly, so each pair is looked up once. The candidate attributes
    are co-partitioned with the facility's lists, which are exploded only after the shuffle.
    """

    def is_before_mailing(timestamp_col: str) -> Column:
        return F.col(timestamp_col) < F.col("sent_at")

    could_be_listed = F.col("unmet") & is_before_mailing("signed_up_at")
    violation_sql = " OR ".join(
        RULE_VIOLATIONS[rule]
        for rule in ("wrong_region", "wrong_practice", "nursing_home_conflict")
    )
    verdict = (
        F.when(F.isnull("candidate_id"), None)
        .when(F.isnull("available"), "unknown_ids")
        .when(
            could_be_listed & (is_rule_match() | is_before_mailing("tagged_at")),
            "agreed",
        )
        .when(could_be_listed & ~F.expr(violation_sql), "now_unavailable")
        .otherwise("unexplained")
    )
    is_hot_facility = find_hot_keys(
        sketch_keys(mailings(mailing_log), ["facility_id"])
    ).include(["facility_id"])
    hot_timelines = timelines.filter(is_hot_facility)
    salt_counts = hot_timelines.groupBy("facility_id").agg(
        F.ceil(F.sum("mailings") / MAILINGS_PER_PIECE).alias("pieces")
    )
    all_salts = F.expr("explode(sequence(0, coalesce(pieces, 1) - 1))")
    replicated_grants = tag_grants.join(
        F.broadcast(salt_counts), "facility_id", "left"
    ).withColumn("piece", all_salts)
    log_metrics = Observation()
    logged_pairs = materialize(
        _with_salt(explode_sends(mailing_log), salt_counts, is_hot_facility)
        .unionByName(replicated_grants, allowMissingColumns=True)
        .groupBy(*_SALTED_KEYS, "candidate_id")
        .agg(
            F.count("tracking_id").alias("count"), F.min("tagged_at").alias("tagged_at")
        )
        .filter("count > 0")
        .observe(log_metrics, F.zeroifnull(F.sum("count")).alias("ids"))
        .drop("count")
    )
    hot_candidates = find_hot_keys(sketch_keys(logged_pairs, ["candidate_id"]))
    candidate_attrs = lookup(
        logged_pairs, supply, ["candidate_id"], busy=hot_candidates
    ).select(
        *_SALTED_KEYS,
        "candidate_id",
        F.struct("tagged_at", "signed_up_at", *OFFER_COLUMNS).alias("facts"),
    )
    logged_lists = mailings(mailing_log.filter("size(candidates) > 0")).select(
        *_MAILING_KEYS, members("candidates").alias("candidates")
    )
    demand = mailing_demand.select(
        *_MAILING_KEYS,
        F.struct("sent_at", "need_id", "unmet", *_CRITERIA_COLUMNS).alias("demand"),
    )
    copartitioned = (
        _with_salt(
            logged_lists.unionByName(demand, allowMissingColumns=True),
            salt_counts,
            is_hot_facility,
        )
        .unionByName(candidate_attrs, allowMissingColumns=True)
        .repartition(
            max(
                shuffle_partitions(mailing_log.sparkSession),
                log_metrics.get["ids"] // SMALL_TASK_ROWS,
            ),
            *_SALTED_KEYS,
        )
        .groupBy(*_SALTED_KEYS, "tracking_id", "candidate_id")
        .agg(
            *[
                F.first(name, ignorenulls=True).alias(name)
                for name in ("candidates", "demand", "facts")
            ]
        )
        .filter("demand IS NOT NULL OR facts IS NOT NULL")
    )
    # Use the hash as the first sort key, since numbers compare faster than string ids.
    pair_window = Window.partitionBy(
        F.xxhash64(*PAIR_KEY), *_SALTED_KEYS, "candidate_id"
    )
    return (
        copartitioned.withColumn(
            "candidate_id",
            F.explode_outer(F.coalesce("candidates", F.array("candidate_id"))),
        )
        .withColumn("facts", F.first("facts", ignorenulls=True).over(pair_window))
        .filter("demand IS NOT NULL")
        .select(*_SALTED_KEYS, "tracking_id", "candidate_id", "demand.*", "facts.*")
        .withColumn("verdict", verdict)
        .groupBy(*_SALTED_KEYS, "tracking_id", "need_id")
        .agg(
            *[
                F.count_if(F.col("verdict") == name).alias(name)
                for name in _VERDICT_COLUMNS
            ]
        )
    )


def _with_salt(
    df: DataFrame, salt_counts: DataFrame, is_hot_facility: Column
) -> DataFrame:
    """Add a `piece` salt column that spreads each hot facility's mailings across its salt buckets.

    The number of hot facilities is bounded, so `salt_counts` is safe to broadcast. A hot id missing from it
    belongs to no existing facility. Its mailings are not replayed and are dropped here.
    """
    salt = F.pmod(F.xxhash64("tracking_id"), F.coalesce("pieces", F.lit(1)))
    joined = df.join(F.broadcast(salt_counts), "facility_id", "left").filter(
        F.isnotnull("pieces") | ~is_hot_facility
    )
    return joined.withColumn("piece", salt).drop("pieces")
