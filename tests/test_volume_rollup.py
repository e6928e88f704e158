"""Check that the rollup scales to a larger log by adding tasks rather than increasing task size."""

from matchflow.queries import insights
from tests.small_market import facility, make_mailing
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    collect_rows,
    write_tables,
)
from tests.workload import workload


def test_task_count_scales_with_number_of_logged_ids(
    spark, tmp_path, monkeypatch, spread_out
):
    monkeypatch.setattr("matchflow.session.SMALL_TASK_ROWS", 100, raising=False)
    log = [
        make_mailing(f"k{i}", "f1", [f"c{i}-{j}" for j in range(98)]) for i in range(40)
    ]
    folder = write_tables(
        tmp_path,
        facilities=[facility("f1", "General", ["North", "South"])],
        tracking=log,
    )
    with workload(spark) as metrics:
        totals = collect_rows(insights.mailing_volume_rollup(spark, folder))
    assert metrics.most_tasks >= 40
    assert_same_rows(totals, run_sql_definition("mailing_volume_rollup", folder))
