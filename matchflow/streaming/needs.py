"""Streaming jobs over staffing requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.functions.lists import members
from matchflow.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    floor_div_micros,
)
from matchflow.operators import running
from matchflow.operators.latest import latest_per_key
from matchflow.plans.demand import REQUEST_ORDER, explode_requests
from matchflow.plans.history import mailings
from matchflow.scratch import materialize
from matchflow.session import run_concurrently
from matchflow.streaming.base import AggregateJob, KnownFacilitiesJob, StreamJob
from matchflow.streaming.keyed_table import Partitioning


class NeedsBoard(KnownFacilitiesJob):
    """Track each known facility's latest request, by request time rather than arrival order, and whether it is unmet."""

    schema = (
        "facility_id string, need_id string, requested_at timestamp, in_need boolean"
    )
    keys = ("facility_id",)

    def prepare(self, needs: DataFrame) -> DataFrame:
        requests = explode_requests(needs).selectExpr(
            "facility_id", *REQUEST_ORDER, "unmet AS in_need"
        )
        return latest_per_key(requests, self.keys, REQUEST_ORDER)


class RepeatSubmissions(AggregateJob):
    """Sessionize each facility's requests into bursts of two or more, with at most `GAP` between consecutive requests.

    State is kept per facility and tumbling window (`slot`) of length `GAP`, since all requests in a slot belong
    to the same burst. Slots are merged on read, so a late request that bridges two bursts needs no special handling.
    """

    GAP = 30 * MICROS_PER_MINUTE

    schema = (
        "facility_id string, slot bigint, first_at timestamp, last_at timestamp, "
        "submissions bigint, unmet_submissions bigint"
    )
    keys = ("facility_id", "slot")

    def prepare(self, needs: DataFrame) -> DataFrame:
        slot = floor_div_micros(F.unix_micros("created_at"), self.GAP).alias("slot")
        return (
            explode_requests(needs)
            .groupBy("facility_id", slot)
            .agg(
                F.min("created_at").alias("first_at"),
                F.max("created_at").alias("last_at"),
                F.count("*").alias("submissions"),
                F.count_if("unmet").alias("unmet_submissions"),
            )
        )

    def read(self) -> DataFrame:
        # Skew is limited: a facility has at most one row per 30 minutes, regardless of its request volume.
        facility_window = Window.partitionBy("facility_id").orderBy("slot")
        gap_micros = F.unix_micros("first_at") - F.unix_micros(
            F.lag("last_at").over(facility_window)
        )
        slots = super().read().withColumn("starts_burst", gap_micros > self.GAP)
        return (
            slots.withColumn("burst", F.count_if("starts_burst").over(facility_window))
            .groupBy("facility_id", "burst")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("submissions").alias("submissions"),
                F.sum("unmet_submissions").alias("unmet_submissions"),
            )
            .filter("submissions > 1")
            .drop("burst")
        )


class NeedResponses(StreamJob):
    """For each unmet request, find the first mailing with candidates sent to its facility within `max_wait`.

    This is an as-of join, since a stream-stream join would pair each request with every mailing in its
    window. Time is bucketed into periods of length `max_wait`, so a response falls in the request's
    period or the next, and a batch recomputes only the periods at or adjacent to its rows.
    """

    EVENT = ["facility_id", "period", "at", "id"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_wait: timedelta = timedelta(hours=72),
    ) -> None:
        super().__init__(spark, folder)
        self.patience = max_wait // timedelta(microseconds=1)
        event_schema = "facility_id string, period bigint, at bigint, id string"
        response_schema = f"{event_schema}, response struct<at: bigint, id: string>"
        by_time = Partitioning("period", F.floor(F.col("period") / 4))
        self.mailings = self.table("mailings", event_schema, self.EVENT, split=by_time)
        self.responses = self.table(
            "responses", response_schema, self.EVENT, split=by_time
        )

    def prepare(self, needs: DataFrame, tracking: DataFrame) -> DataFrame:
        unmet_requests = explode_requests(needs).filter("unmet")
        candidate_mailings = mailings(
            tracking.filter(F.size(members("candidates")) > 0)
        )
        event_micros = F.unix_micros("created_at")
        return (
            unmet_requests.selectExpr(
                "facility_id", "created_at", "need_id AS id", "true AS is_need"
            )
            .union(
                candidate_mailings.selectExpr(
                    "facility_id", "created_at", "tracking_id", "false"
                )
            )
            .select(
                "facility_id",
                floor_div_micros(event_micros, self.patience).alias("period"),
                event_micros.alias("at"),
                "id",
                "is_need",
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_events = materialize(batch)

        def get_period_keys(*offsets: int) -> DataFrame:
            shifted = new_events.withColumn("shift", F.explode(F.lit(list(offsets))))
            return shifted.selectExpr(
                "facility_id", "period + shift AS period"
            ).distinct()

        stored_requests = self.responses.read(batch_id, get_period_keys(-1, 0)).select(
            *self.EVENT, F.lit(True)
        )
        stored_mailings = self.mailings.read(
            batch_id, get_period_keys(-1, 0, 1)
        ).select(*self.EVENT, F.lit(False))
        writes = [
            lambda: self.responses.upsert(
                self._respond(
                    new_events.union(stored_requests).union(stored_mailings).distinct()
                ),
                batch_id,
            ),
            lambda: self.mailings.upsert(
                new_events.filter("NOT is_need").distinct(), batch_id
            ),
        ]
        run_concurrently(self.spark, writes)

    def read(self) -> DataFrame:
        return self.responses.read().select(
            F.col("id").alias("need_id"),
            "facility_id",
            F.col("response.id").alias("tracking_id"),
            floor_div_micros(
                F.col("response.at") - F.col("at"), MICROS_PER_SECOND
            ).alias("wait_seconds"),
        )

    def _respond(self, events: DataFrame) -> DataFrame:
        """Find each request's next mailing using a running minimum over its facility's events, newest first."""
        next_mailing = running.running_min(
            F.when(~F.col("is_need"), F.struct("at", "id"))
        )
        events_with_age = events.withColumn("age", -F.col("at"))
        return (
            running.with_running_aggregates(
                events_with_age,
                ["facility_id"],
                ["age", "is_need", "id"],
                following=next_mailing,
            )
            .filter("is_need")
            .withColumn(
                "response",
                F.when(
                    F.col("following.at") - F.col("at") <= self.patience,
                    F.col("following"),
                ),
            )
        )
