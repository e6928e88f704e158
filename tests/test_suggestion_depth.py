"""Check that rankings are scanned only as deep as needed to find a facility's top candidates."""

from matchflow.models import tag_suggestions
from matchflow.queries.predictions import suggest_candidate_tags
from tests.small_market import make_candidate, facility, make_need
from tests.support import collect_by_key, write_tables


def test_evaluates_only_top_ranked_rows_when_they_contain_the_best_candidates(
    spark, tmp_path, monkeypatch
):
    evaluated_counts = []
    original_fn = tag_suggestions._leading_candidates

    def spy_leading_candidates(*args):
        top_candidates_df = original_fn(*args)
        evaluated_counts.append(top_candidates_df.count())
        return top_candidates_df

    monkeypatch.setattr(tag_suggestions, "_leading_candidates", spy_leading_candidates)
    folder = write_tables(
        tmp_path,
        facilities=[facility("f", "General", ["North"])],
        needs=[make_need("n1", ["f"], None, "ICU")],
        candidates=[
            make_candidate(f"c{i:02d}", ["ICU"], ["South"]) for i in range(100)
        ],
    )
    suggestions_by_rank = collect_by_key(
        suggest_candidate_tags(spark, folder), "place", "candidate_id"
    )
    assert suggestions_by_rank == {i + 1: f"c{i:02d}" for i in range(5)}
    assert evaluated_counts == [10]
