"""Streaming jobs over the mailing log, whose rows can be duplicated, late or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.analytics.mailing_log import logged_list_mailings
from matchflow.functions.lists import count_non_null
from matchflow.functions.times import (
    MICROS_PER_DAY,
    DISPLAY_DATE_FORMAT,
    FOLDER_DATE_FORMAT,
    local_date,
)
from matchflow.operators.heavy_hitters import find_hot_keys, sketch_keys
from matchflow.options import DEFAULT_ZONE
from matchflow.plans.history import MAILING_ORDER, explode_sends
from matchflow.plans.matching import PAIR_KEY
from matchflow.streaming import dry_spell_state
from matchflow.streaming.base import AggregateJob, KnownFacilitiesJob, StreamJob
from matchflow.streaming.keyed_table import INITIAL_LOAD, Partitioning


class SendHistory(KnownFacilitiesJob):
    """Track the first and last send of each candidate to each existing facility.

    After conversion with `plans.history.pairs_to_tracking`, the result can replace the full log in a mailing run.
    """

    schema = (
        "facility_id string, candidate_id string, first_tracking_id string, "
        "first_sent_at timestamp, last_sent_at timestamp"
    )
    keys = PAIR_KEY

    def prepare(self, tracking: DataFrame) -> DataFrame:
        return (
            explode_sends(tracking)
            .groupBy(*PAIR_KEY)
            .agg(
                F.min_by("tracking_id", F.struct(*MAILING_ORDER)).alias(
                    "first_tracking_id"
                ),
                F.min("created_at").alias("first_sent_at"),
                F.max("created_at").alias("last_sent_at"),
            )
        )


class DailyMailings(StreamJob):
    """Aggregate mailing volume per local calendar day.

    One narrow row is stored per mailing, and each micro-batch recomputes the totals of the affected days.
    Unlike a streaming `dropDuplicates`, this deduplicates rows map-side, before the shuffle.
    """

    def __init__(
        self, spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
    ) -> None:
        super().__init__(spark, folder)
        self.zone = zone
        weekly_partitioning = Partitioning(
            "local_date", F.floor(F.unix_date("local_date") / 7)
        )
        seen_schema = "local_date date, id string, listed int"
        self.seen = self.table(
            "seen",
            seen_schema,
            ["local_date", "id", "listed"],
            split=weekly_partitioning,
        )
        totals_schema = "local_date date, mailings bigint, candidates_listed bigint, empty_mailings bigint"
        self.totals = self.table("totals", totals_schema, ["local_date"])

    def prepare(self, tracking: DataFrame) -> DataFrame:
        candidate_count = count_non_null("candidates")
        return tracking.select(
            local_date("created_at", self.zone).alias("local_date"),
            "id",
            candidate_count.alias("listed"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.seen.upsert(batch.distinct(), batch_id)
        affected_dates = self.seen.changes(batch_id).select("local_date").distinct()
        updated_totals = (
            self.seen.read(batch_id + 1, affected_dates)
            .groupBy("local_date")
            .agg(
                F.count("*").alias("mailings"),
                F.sum("listed").alias("candidates_listed"),
                F.count_if(F.col("listed") == 0).alias("empty_mailings"),
            )
        )
        self.totals.upsert(updated_totals, batch_id)

    def read(self) -> DataFrame:
        return self.totals.read().select(
            "local_date",
            F.date_format("local_date", FOLDER_DATE_FORMAT).alias("folder_date"),
            F.date_format("local_date", DISPLAY_DATE_FORMAT).alias("date_text"),
            "mailings",
            "candidates_listed",
            "empty_mailings",
        )


class DrySpells(AggregateJob):
    """Count, per facility, the runs that triggered a no-candidates notice and those where it was suppressed.

    Spark keeps state by facility and period, so a micro-batch updates only the periods that contain its
    runs, however late they arrive. Each period is aggregated independently. Dry spells (consecutive runs
    without candidates) that cross period boundaries are merged on read.

    The default period is one week. Facilities that are hot keys in `backlog`, a snapshot of the log at the
    job's first start, are permanently assigned shorter periods, so that no state key holds many more than
    `RUNS_PER_PERIOD` runs. The others are hashed into groups of up to about that many runs per week that
    share a state key, since each key costs a pandas call. Without a backlog to size the groups from,
    every facility gets its own state keys.
    """

    RUNS_PER_PERIOD = 1000
    # Minimum group count, to leave headroom for a log that outgrows a small backlog.
    LEAST_GROUPS = 256

    schema = dry_spell_state.SUMMARY_SCHEMA
    keys = ["facility_id", "period"]

    def __init__(
        self, spark: SparkSession, folder: str, backlog: DataFrame | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.backlog = backlog
        self.short_periods = self.table(
            "short_periods", "facility_id string, length bigint", ["facility_id"]
        )
        self.sharing = self.table("sharing", "groups bigint", ["groups"])

    def prepare(self, tracking: DataFrame) -> DataFrame:
        if self.short_periods.is_new():
            period_lengths = (
                self.short_periods.read()
                if self.backlog is None
                else self._period_lengths(self.backlog)
            )
            self.short_periods.upsert(period_lengths, INITIAL_LOAD)
        if self.sharing.is_new():
            group_count_df = (
                self.sharing.read()
                if self.backlog is None
                else self._group_count(self.backlog)
            )
            self.sharing.upsert(group_count_df, INITIAL_LOAD)
        event_micros = F.unix_micros("created_at")
        group_key = F.xxhash64("facility_id")
        if group_count_row := self.sharing.read().first():
            group_key = F.when(
                F.isnull("length"), F.pmod(group_key, F.lit(group_count_row.groups))
            ).otherwise(group_key)
        with_period_length = logged_list_mailings(tracking).join(
            F.broadcast(self.short_periods.read()), "facility_id", "left"
        )
        runs = with_period_length.select(
            "facility_id",
            group_key.alias("group"),
            (
                event_micros
                - F.pmod(event_micros, F.least("length", F.lit(7 * MICROS_PER_DAY)))
            ).alias("period"),
            event_micros.alias("micros"),
            "tracking_id",
            (~F.col("had_any")).alias("is_dry"),
        )
        return runs.groupBy("group", "period").applyInPandasWithState(
            dry_spell_state.add_runs,
            self.schema,
            dry_spell_state.STATE_SCHEMA,
            self.output_mode,
            "NoTimeout",
        )

    def read(self) -> DataFrame:
        prev_ends_dry = F.lag("ends_dry", default=False).over(
            Window.partitionBy("facility_id").orderBy("period")
        )
        periods = (
            super()
            .read()
            .withColumn(
                "notices",
                F.col("spells") - (F.col("opens_dry") & prev_ends_dry).cast("int"),
            )
        )
        return periods.groupBy("facility_id").agg(
            F.sum("runs").alias("runs"),
            F.sum("notices").alias("notices"),
            F.sum(F.col("dry_runs") - F.col("notices")).alias("silenced"),
            F.max_by("last_tracking_id", "period").alias("last_tracking_id"),
            F.max_by("ends_dry", "period").alias("flag_after"),
        )

    def _group_count(self, backlog: DataFrame) -> DataFrame:
        """Return the number of `groups` needed for the peak week, or no rows if the backlog has no runs."""
        weekly_counts = (
            logged_list_mailings(backlog)
            .groupBy(F.floor(F.unix_micros("created_at") / (7 * MICROS_PER_DAY)))
            .count()
        )
        required_groups = weekly_counts.select(
            F.ceil(F.max("count") / self.RUNS_PER_PERIOD).alias("groups")
        ).dropna()
        return required_groups.select(
            F.greatest("groups", F.lit(self.LEAST_GROUPS)).alias("groups")
        )

    def _period_lengths(self, backlog: DataFrame) -> DataFrame:
        """Return the average microseconds per `RUNS_PER_PERIOD` runs for a bounded number of hot-key facilities."""
        runs = logged_list_mailings(backlog)
        hot_key_runs = runs.where(
            find_hot_keys(sketch_keys(runs, ["facility_id"])).include(["facility_id"])
        )
        span_micros = (
            F.unix_micros(F.max("created_at")) - F.unix_micros(F.min("created_at")) + 1
        )
        return hot_key_runs.groupBy("facility_id").agg(
            F.ceil(span_micros / F.count("*") * self.RUNS_PER_PERIOD).alias("length")
        )
