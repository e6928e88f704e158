"""Check that the classifiers work in a session that has used an Observation, as every mailing job does."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from matchflow.queries import predictions
from tests.support import collect_by_key, utc, write_tables

EARLY, CUTOFF = utc(2021, 4, 1), utc(2021, 4, 20)


@pytest.fixture(autouse=True)
def observed(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()


def test_scores_hire_propensity(spark, tmp_path):
    training_rows = [
        {"created_at": EARLY, "ft_v_pt": "Full", "hired": "Yes"},
        {"created_at": EARLY, "ft_v_pt": "Part"},
    ] * 5
    rows = [row | {"id": f"c{i}"} for i, row in enumerate(training_rows)]
    rows += [
        {"id": employment_type, "created_at": CUTOFF, "ft_v_pt": employment_type}
        for employment_type in ("Full", "Part")
    ]
    scored_df = predictions.hire_propensity(
        spark, write_tables(tmp_path, candidates=rows), CUTOFF
    )
    probabilities = collect_by_key(scored_df, "candidate_id", "probability")
    assert probabilities["Part"] < 0.5 < probabilities["Full"]


def test_scores_unmet_need_risk(spark, tmp_path):
    training_rows = [
        {"practice_area_1": "ICU", "needs_met": "No"},
        {"practice_area_1": "ER", "needs_met": "Yes"},
    ] * 5
    rows = [
        row | {"id": f"n{i}", "created_at": EARLY}
        for i, row in enumerate(training_rows)
    ]
    rows += [
        {"id": practice, "created_at": CUTOFF, "practice_area_1": practice}
        for practice in ("ICU", "ER")
    ]
    scored_df = predictions.unmet_need_risk(
        spark, write_tables(tmp_path, needs=rows), CUTOFF
    )
    probabilities = collect_by_key(scored_df, "need_id", "probability")
    assert probabilities["ER"] < 0.5 < probabilities["ICU"]
