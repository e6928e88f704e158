"""Test that link arrays are deduplicated before they are exploded."""

from matchflow.queries import insights
from tests.small_market import make_mailing
from tests.support import collect_rows, write_tables
from tests.workload import workload


def test_shuffles_records_instead_of_exploded_links(spark, tmp_path):
    ids = [f"c{i}" for i in range(1000)]
    mailings = [
        make_mailing("k1", "f1", candidate_ids)
        for candidate_ids in (ids, ids, ["c1", None, "other", "other"], [])
    ]
    with workload(spark) as metrics:
        links = collect_rows(
            insights.unnest_links(spark, write_tables(tmp_path, tracking=mailings))
        )
    assert sorted(link["target_id"] for link in links) == sorted([*ids, "other", "f1"])
    assert metrics.shuffled_rows <= 2 * len(mailings)
