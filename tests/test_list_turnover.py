"""Test that comparing consecutive candidate lists shuffles them no more than ordering requires."""

import random

from matchflow.queries import insights
from tests.small_market import make_mailing
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    collect_rows,
    write_tables,
)
from tests.workload import workload


def test_few_duplicates_do_not_trigger_extra_full_shuffle(spark, tmp_path):
    rng = random.Random(1)
    mailings = [
        make_mailing(f"k{i:03d}", "f1", [rng.randbytes(100).hex() for _ in range(20)])
        for i in range(200)
    ]
    folder = write_tables(tmp_path, tracking=mailings + mailings[:3] * 2)
    with workload(spark) as metrics:
        turnover = collect_rows(insights.list_turnover(spark, folder))
    assert_same_rows(turnover, run_sql_definition("list_turnover", folder))
    # Allow two shuffles to order the lists and one to find the first occurrence of each ID.
    assert metrics.shuffled_bytes < 3.7 * sum(
        len(key) for row in mailings for key in row["candidates"]
    )
