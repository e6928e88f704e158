"""Test that an alert micro-batch does not broadcast stored tables, which would collect them on the driver."""

from matchflow.sources.tables import read_records
from matchflow.streaming.matches import NewCandidateAlerts


def test_does_not_broadcast_demand_or_history(
    spark, small_dir, tmp_path, monkeypatch, capsys
):
    records = read_records(spark, small_dir)
    job = NewCandidateAlerts(
        spark, str(tmp_path), records.facilities, records.needs, records.tracking
    )
    monkeypatch.setattr(job.alerts, "upsert", lambda alerts_df, _: alerts_df.explain())
    job.apply(job.prepare(records.candidates), 0)
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
