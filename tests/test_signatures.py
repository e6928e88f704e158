"""Check that the shuffle cost of MinHash signatures is independent of how set members are partitioned."""

from matchflow.operators.similar_sets import find_candidate_pairs
from tests.workload import workload


def test_shuffle_size_is_similar_for_scattered_and_colocated_members(spark):
    shuffled_row_counts = []
    for owner_expr in ("id DIV 20", "id % 100"):
        with workload(spark) as metrics:
            find_candidate_pairs(
                spark.range(0, 2000, 1, 20).selectExpr(
                    f"{owner_expr} AS owner", "id AS member"
                ),
                0.3,
                10,
            )
        shuffled_row_counts.append(metrics.shuffled_rows)
    assert 0 < shuffled_row_counts[1] < 1.5 * shuffled_row_counts[0]
