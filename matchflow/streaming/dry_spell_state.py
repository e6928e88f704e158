"""Group state for the notify-once stream: the deduplicated runs of a group of facilities in one period."""

import sys
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_SCHEMA = "facility_id array<string>, micros array<bigint>, tracking_id array<string>, is_dry array<boolean>"
SUMMARY_COLUMNS = {
    "facility_id": "string",
    "period": "bigint",
    "runs": "bigint",
    "dry_runs": "bigint",
    "spells": "bigint",
    "opens_dry": "boolean",
    "ends_dry": "boolean",
    "last_tracking_id": "string",
}
SUMMARY_SCHEMA = ", ".join(map(" ".join, SUMMARY_COLUMNS.items()))


def add_runs(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new runs into the state in event-time order and emit updated summaries for the affected facilities.

    Late runs are always accepted, and duplicates are ignored.
    """
    _, period = key
    stored_runs = set(zip(*state.get)) if state.exists else set()
    incoming_runs = set()
    for pdf in arrivals:
        incoming_runs.update(
            zip(
                *[
                    pdf[name].tolist()
                    for name in ("facility_id", "micros", "tracking_id", "is_dry")
                ]
            )
        )
    if changed_ids := set(map(itemgetter(0), incoming_runs - stored_runs)):
        runs = sorted(stored_runs | incoming_runs)
        state.update(tuple(map(list, zip(*runs))))
        summaries = [
            _summarize_runs(group, period)
            for facility_id, group in groupby(runs, itemgetter(0))
            if facility_id in changed_ids
        ]
        yield pd.DataFrame(summaries, columns=list(SUMMARY_COLUMNS), dtype=object)


def _summarize_runs(runs: Iterator[tuple], period: int) -> tuple:
    facility_ids, _, tracking_ids, dry_flags = zip(*runs)
    spell_count = sum(
        is_dry and not prev_dry for prev_dry, is_dry in pairwise([False, *dry_flags])
    )
    return (
        facility_ids[0],
        period,
        len(tracking_ids),
        sum(dry_flags),
        spell_count,
        dry_flags[0],
        dry_flags[-1],
        tracking_ids[-1],
    )
