"""Check that scanning the log newest first with bitmap filters does not miss older mailings."""

import pytest

from matchflow.plans import history, matching
from matchflow.queries.inputs import read_market_and_tags
from matchflow.sources.tables import read_table
from tests.small_market import TABLES, make_mailing
from tests.support import assert_same_rows, utc, write_tables


@pytest.mark.parametrize("slots", [1, 2**26])
def test_previously_sent_includes_recent_old_undated_and_multi_facility_mailings(
    spark, tmp_path, monkeypatch, slots
):
    monkeypatch.setattr(history, "LONG_LOG_ROWS", 1)
    monkeypatch.setattr("matchflow.operators.sieve.SLOTS", slots)
    log = [
        *[
            make_mailing(
                f"new{i}", "f1", ["c1", None, "c2"], created_at=utc(2020, 4, 1)
            )
            for i in range(2)
        ],
        *TABLES["tracking"],
        make_mailing("undated", "f2", ["c4"], created_at=None),
        make_mailing("wide", None, ["c3"]) | {"facility": [None, "f3", *"abcdefghi"]},
    ]
    folder = write_tables(tmp_path, **TABLES | {"tracking": log})
    inputs = *read_market_and_tags(spark, folder), read_table(spark, folder, "tracking")
    sends_by_age = history.split_sends_by_age(inputs[-1], of=inputs[0])
    assert [
        sends_df.filter("facility_id = 'f1'").count() for sends_df in sends_by_age
    ] == [4, 3]
    pairs_df = matching.materialize_labelled_pairs(*inputs)
    sent_pairs = sorted(
        row.facility_id + row.candidate_id
        for row in pairs_df.filter("previously_sent = 'Yes'").collect()
    )
    assert sent_pairs == ["f1c1", "f1c2", "f1c7", "f2c4", "f3c3", "f5c4"]
    assert_same_rows(
        pairs_df, matching.labelled_matches(*inputs).select(*pairs_df.columns)
    )
