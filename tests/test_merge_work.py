"""Tests that merging duplicate sign-ups looks up only the candidates and linked IDs it may change."""

import pytest
from matchflow.plans.refresh import remap_linked_ids
from matchflow.sources.tables import read_table
from tests.small_market import make_candidate
from tests.support import assert_same_rows, create_df
from tests.workload import workload

BULK_SIZE = 20_000
# Synthetic duplicate sign-ups for the same person.
DUPLICATE_CANDIDATES = [
    make_candidate(key, None, None, email_address="twin@x.example")
    for key in ("a", "b")
]


@pytest.mark.usefixtures("spread_out")
def test_remap_does_not_shuffle_unmapped_ids_and_preserves_edge_case_arrays(spark):
    def create_links_df(linked_id):
        edge_case_rows = [
            ("k2", [None, linked_id, linked_id]),
            ("k2", [None, linked_id, linked_id]),
            ("k3", []),
            ("k4", None),
            (None, ["a"]),
        ]
        large_row = ("k1", [f"x{i}" for i in range(BULK_SIZE)] + [linked_id])
        return create_df(
            spark, "id string, candidates array<string>", [large_row, *edge_case_rows]
        )

    id_mapping_df = create_df(
        spark, "candidate_id string, survivor_id string", [("a", "b"), (None, "b")]
    )
    with workload(spark) as metrics:
        remapped_rows = remap_linked_ids(
            create_links_df("a"), "candidates", id_mapping_df
        ).collect()
    assert_same_rows([row.asDict() for row in remapped_rows], create_links_df("b"))
    assert metrics.shuffled_rows < BULK_SIZE / 100
