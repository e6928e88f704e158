"""Streaming jobs that match records as they arrive, instead of in a daily batch."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.lists import members
from matchflow.operators.latest import upsert
from matchflow.operators.sieve import split_by_key_bitmap
from matchflow.plans import matching
from matchflow.plans.demand import facilities_in_need, materialize_open_demand
from matchflow.plans.documents import get_latest_documents, to_typed_table
from matchflow.plans.history import explode_sends, get_sent_pairs, deduplicate_tracking
from matchflow.plans.incremental import filter_by_linked_ids, find_affected_matches
from matchflow.plans.matching import PAIR_KEY
from matchflow.plans.supply import OFFER_COLUMNS, candidate_supply
from matchflow.scratch import materialize, materialize_concurrently
from matchflow.session import run_concurrently
from matchflow.sources.pages import (
    ARRIVAL_KEY,
    ARRIVAL_ORDER,
    parse_pages,
    quarantined_records,
)
from matchflow.sources.tables import RECORD_TABLES, SCHEMAS, Records
from matchflow.streaming.base import StreamJob
from matchflow.streaming.keyed_table import INITIAL_LOAD, by_hash
from matchflow.streaming.records import ARRIVAL_SCHEMA, QUARANTINE_SCHEMA

# For each table, the array column that references the facilities whose matches a row affects.
_FACILITY_LINK_COLUMNS = {
    "needs": "facility",
    "candidate_tags": "authorized_facilities",
    "tracking": "facility",
}


class NewCandidateAlerts(StreamJob):
    """Emit one alert per rule match between a new candidate and a facility in need, excluding pairs already sent."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        facilities: DataFrame,
        needs: DataFrame,
        tracking: DataFrame,
    ) -> None:
        super().__init__(spark, folder)
        self.demand = materialize_open_demand(facilities, needs)
        self.sent = materialize(get_sent_pairs(tracking, of=self.demand))
        schema = "facility_id string, candidate_id string, need_id string, signed_up_at timestamp"
        self.alerts = self.table("alerts", schema, PAIR_KEY)

    def prepare(self, candidates: DataFrame) -> DataFrame:
        return candidate_supply(candidates).select(
            "candidate_id",
            "signed_up_at",
            "available",
            "offered_regions",
            "offered_practices",
            "nursing_home_ok",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Force sort-merge joins: both tables look small on disk and would be broadcast via the driver on every batch.
        pairs = matching.rule_matches(self.demand.hint("merge"), batch)
        self.alerts.upsert(
            pairs.join(self.sent.hint("merge"), PAIR_KEY, "left_anti"), batch_id
        )

    def read(self) -> DataFrame:
        return self.alerts.read()


class LiveMatches(StreamJob):
    """Incrementally maintain the match table for the `stored` records from a stream of fetched pages.

    Each batch recomputes the pairs of the facilities and candidates that its records affect, and writes
    only the changes. The tracking log is exploded once into a send count per pair, which later batches
    adjust for the mailings they insert or update. A batch scans the log once for those mailings, or not at
    all if it has none. It reads the counts once, both to adjust them and to set `previously_sent`.
    `stored` must not change after the job first starts.
    """

    def __init__(self, spark: SparkSession, folder: str, stored: Records) -> None:
        super().__init__(spark, folder)
        self.stored = stored
        self.quarantine = self.table("quarantine", QUARANTINE_SCHEMA, ARRIVAL_KEY)
        self.fetched = {
            name: self.table(
                name,
                f"{SCHEMAS[name].toDDL()}, {ARRIVAL_SCHEMA}",
                ["id"],
                ARRIVAL_ORDER,
            )
            for name in RECORD_TABLES
        }
        # Facilities no longer in need and pairs that no longer match remain as tombstones: keys with null values.
        criteria_ddl = "regions array<string>, practices array<string>, slots array<string>, nursing_home_only boolean"
        self.demand = self.table(
            "demand", f"facility_id string, {criteria_ddl}", ["facility_id"]
        )
        pair_ddl = "facility_id string, candidate_id string"
        by_facility = by_hash("facility_id", self.buckets)
        self.matches = self.table(
            "matches",
            f"{pair_ddl}, previously_sent string",
            PAIR_KEY,
            split=by_facility,
        )
        self.sent = self.table(
            "sent", f"{pair_ddl}, times_sent bigint", PAIR_KEY, split=by_facility
        )

    def prepare(self, pages: DataFrame) -> DataFrame:
        if self.matches.is_new():
            stored = self.stored
            self.demand.upsert(
                facilities_in_need(stored.facilities, stored.needs), INITIAL_LOAD
            )
            pairs = matching.matches(
                self.demand.read(),
                candidate_supply(stored.candidates),
                stored.candidate_tags,
            )
            self.sent.upsert(
                _aggregate_send_counts(
                    _get_send_count_deltas(
                        _with_sign(deduplicate_tracking(stored.tracking), 1)
                    )
                ),
                INITIAL_LOAD,
            )
            self.matches.upsert(
                matching.mark_previously_sent(pairs, self.sent.read()), INITIAL_LOAD
            )
        return pages

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        updates = self._store_edits(batch, batch_id)
        previous_versions = self._replaced_by(updates, batch_id)
        facilities = materialize(_get_affected_facilities(updates, previous_versions))
        candidates = updates.candidates.select(F.col("id").alias("candidate_id"))
        steps = [
            partial(self._rematch, facilities, candidates, batch_id),
            partial(
                self._count_changes,
                updates.tracking.select("id"),
                previous_versions["tracking"],
                batch_id,
            ),
        ]
        new_matches, count_deltas = run_concurrently(self.spark, steps)
        sent_pairs = self._recount_history(new_matches, count_deltas, batch_id).filter(
            "times_sent > 0"
        )
        old_matches = self.matches.read(batch_id, facilities, candidates)
        self.matches.upsert(
            _get_changed_matches(
                old_matches, matching.mark_previously_sent(new_matches, sent_pairs)
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.matches.read().dropna(subset=["previously_sent"])

    def _rematch(
        self, facilities: DataFrame, candidates: DataFrame, batch_id: int
    ) -> DataFrame:
        """Upsert the affected facilities' demand and return all current matches for those facilities or candidates."""
        read_current = partial(self._table_before, batch_id=batch_id + 1)
        in_need = facilities_in_need(
            read_current("facilities"),
            filter_by_linked_ids(
                read_current("needs"), "facility", facilities, per_link=True
            ),
        )
        self.demand.upsert(facilities.join(in_need, "facility_id", "left"), batch_id)
        demand = self.demand.read(batch_id + 1).dropna(subset=["regions"])
        # Materialize these because matching reads them many times, and each read would merge the updates again.
        offers = candidate_supply(read_current("candidates")).select(
            "candidate_id", *OFFER_COLUMNS
        )
        supply, tags = materialize_concurrently(offers, read_current("candidate_tags"))
        return materialize(
            find_affected_matches(demand, supply, tags, facilities, candidates)
        )

    def _count_changes(
        self, updated_ids: DataFrame, old_versions: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return each pair's send count delta between the old and new versions of the updated mailings."""
        new_versions = self.fetched["tracking"].read(batch_id + 1, updated_ids)
        signed_versions = materialize(
            _with_sign(old_versions.dropDuplicates(["id"]), -1).union(
                _with_sign(new_versions, 1)
            )
        )
        return materialize(
            _aggregate_send_counts(_get_send_count_deltas(signed_versions)).filter(
                "times_sent <> 0"
            )
        )

    def _recount_history(
        self, pairs: DataFrame, count_deltas: DataFrame, batch_id: int
    ) -> DataFrame:
        """Apply `count_deltas` to the stored send counts and return the current counts for those pairs and `pairs`."""
        previous_counts = self.sent.read(
            batch_id, pairs, count_deltas.select(*PAIR_KEY)
        )
        partial_counts = count_deltas.withColumn("changed", F.lit(True)).unionByName(
            previous_counts, allowMissingColumns=True
        )
        counts = materialize(
            _aggregate_send_counts(
                partial_counts, F.bool_or("changed").alias("changed")
            )
        )
        self.sent.upsert(counts.filter("changed"), batch_id)
        return counts

    def _store_edits(self, pages: DataFrame, batch_id: int) -> Records:
        """Upsert a batch's records into the fetched tables, and return them as typed rows."""
        parsed = materialize(parse_pages(pages))
        documents = materialize(get_latest_documents(parsed))
        writes = [
            partial(self.quarantine.upsert, quarantined_records(parsed), batch_id)
        ]
        for name, table in self.fetched.items():
            writes.append(
                partial(
                    table.upsert,
                    to_typed_table(documents, name, keep=ARRIVAL_ORDER),
                    batch_id,
                )
            )
        run_concurrently(self.spark, writes)
        return Records(*[table.changes(batch_id) for table in self.fetched.values()])

    def _replaced_by(self, updates: Records, batch_id: int) -> dict[str, DataFrame]:
        """Return the previous versions of the batch's records for each table that references facilities."""

        def get_previous_versions(name: str) -> DataFrame:
            updated = getattr(updates, name)
            if updated.isEmpty():
                return updated
            prefiltered = split_by_key_bitmap(
                getattr(self.stored, name), updated, "id"
            ).suspects
            return materialize(
                self._with_edits(prefiltered, name, batch_id).join(
                    updated.select("id"), "id", "left_semi"
                )
            )

        previous_versions = run_concurrently(
            self.spark,
            [partial(get_previous_versions, name) for name in _FACILITY_LINK_COLUMNS],
        )
        return dict(zip(_FACILITY_LINK_COLUMNS, previous_versions))

    def _table_before(self, name: str, batch_id: int) -> DataFrame:
        return self._with_edits(getattr(self.stored, name), name, batch_id)

    def _with_edits(self, stored: DataFrame, name: str, batch_id: int) -> DataFrame:
        return upsert(
            stored, self.fetched[name].read(batch_id).drop(*ARRIVAL_ORDER), "id"
        )


def _get_affected_facilities(
    updates: Records, previous_versions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ids of updated facilities and of those referenced by an updated record's old or new version."""
    affected = [updates.facilities.select(F.col("id").alias("facility_id"))]
    for name, link_column in _FACILITY_LINK_COLUMNS.items():
        affected += [
            versions.select(F.explode(link_column))
            for versions in (getattr(updates, name), previous_versions[name])
        ]
    return reduce(DataFrame.union, affected).dropna().distinct()


def _with_sign(tracking: DataFrame, sign: int) -> DataFrame:
    return tracking.select("facility", "candidates", F.lit(sign).alias("sign"))


def _get_send_count_deltas(signed_tracking: DataFrame) -> DataFrame:
    normalized = signed_tracking.withColumn("candidates", members("candidates"))
    return explode_sends(normalized).select(
        *PAIR_KEY, F.col("sign").alias("times_sent")
    )


def _aggregate_send_counts(partial_counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    return partial_counts.groupBy(*PAIR_KEY).agg(
        F.sum("times_sent").alias("times_sent"), *extra_aggs
    )


def _get_changed_matches(old_matches: DataFrame, new_matches: DataFrame) -> DataFrame:
    joined = new_matches.join(
        old_matches.withColumnRenamed("previously_sent", "was"), PAIR_KEY, "full"
    )
    return joined.filter("NOT (previously_sent <=> was)")
