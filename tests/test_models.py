"""Tests that the models are accurate on held-out rows and free of label leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import pytest

from matchflow.queries import predictions
from tests.small_market import (
    make_candidate,
    facility,
    make_mailing,
    make_need,
    make_tag,
)
from tests.support import (
    collect_by_key,
    run_sql_definition,
    pairs_in,
    collect_rows,
    read_tables,
    utc,
    write_tables,
)

CUTOFF = utc(2021, 4, 20)


def compute_roc_auc(scores, label_col):
    positive_ranks = scores["probability"].rank()[scores[label_col]]
    num_positives = len(positive_ranks)
    return (positive_ranks.sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(scores) - num_positives)
    )


@pytest.mark.parametrize(
    ("query", "outcome", "least_area", "most_bias"),
    [
        (predictions.hire_propensity, "was_hired", 0.70, 0.04),
        (predictions.unmet_need_risk, "unmet", 0.65, 0.05),
    ],
)
def test_classifier_meets_auc_and_calibration_thresholds_on_holdout(
    spark, large_sample_dir, query, outcome, least_area, most_bias
):
    scores = query(spark, large_sample_dir).toArrow().to_pandas()
    assert len(scores) >= 2000
    assert compute_roc_auc(scores, outcome) >= least_area
    assert scores["probability"].mean() == pytest.approx(
        scores[outcome].mean(), abs=most_bias
    )


@pytest.mark.parametrize(
    ("query", "table", "key", "change"),
    [
        (predictions.hire_propensity, "candidates", "candidate_id", {"hired": "true"}),
        (predictions.unmet_need_risk, "needs", "need_id", {"needs_met": "Yes"}),
    ],
)
def test_classifier_scores_edge_case_rows_without_label_leakage(
    spark, odd_rows, odd_dir, tmp_path, query, table, key, change
):
    relabeled_rows = [
        row | change if row["created_at"] >= CUTOFF else row for row in odd_rows[table]
    ]
    scores = collect_by_key(query(spark, odd_dir, CUTOFF), key, "probability")
    assert set(scores) == {
        row["id"] for row in relabeled_rows if row["created_at"] >= CUTOFF
    }
    assert all(0 <= score <= 1 for score in scores.values())
    relabeled_dir = write_tables(tmp_path, **odd_rows | {table: relabeled_rows})
    assert (
        collect_by_key(query(spark, relabeled_dir, CUTOFF), key, "probability")
        == scores
    )


def test_classifier_predicts_one_half_without_training_rows(spark, odd_dir):
    assert {
        row.probability
        for row in predictions.hire_propensity(
            spark, odd_dir, utc(2000, 1, 1)
        ).collect()
    } == {0.5}


def test_forecast_wape_is_at_most_25_percent(spark, large_sample_dir):
    forecast = (
        predictions.practice_demand_forecast(spark, large_sample_dir)
        .toArrow()
        .to_pandas()
    )
    assert set(forecast.groupby("practice_key").size()) == {7}
    assert (
        forecast["forecast_requests"] - forecast["actual_requests"]
    ).abs().sum() <= 0.25 * forecast["actual_requests"].sum()


def test_forecast_extrapolates_trend_and_ignores_holdout_week(spark, tmp_path):
    monday_counts = {
        utc(2021, 3, 15) + timedelta(weeks=week): 100 + 20 * week for week in range(5)
    } | {utc(2021, 4, 19): 3}
    timestamps = Counter(monday_counts).elements()
    needs = [
        make_need(f"n{i}", None, None, "ICU", " icu", created_at=ts)
        for i, ts in enumerate(timestamps)
    ]
    needs.append(make_need("unseen", None, None, "Lab", created_at=utc(2021, 4, 20)))
    forecast = collect_by_key(
        predictions.practice_demand_forecast(
            spark, write_tables(tmp_path, needs=needs)
        ),
        "forecast_date",
    )
    assert {row["practice_key"] for row in forecast.values()} == {"icu"}
    assert forecast[date(2021, 4, 19)]["actual_requests"] == 3
    assert forecast[date(2021, 4, 19)]["forecast_requests"] == pytest.approx(
        200, rel=0.02
    )


def test_forecast_gives_nonzero_weight_to_oldest_week(spark, tmp_path):
    timestamps = [CUTOFF - timedelta(weeks=weeks_ago) for weeks_ago in range(1, 31)]
    needs = [
        make_need(str(ts), None, None, "ICU", "Lab", created_at=ts) for ts in timestamps
    ]
    needs.append(make_need("oldest", None, None, "ICU", created_at=timestamps[-1]))
    forecast = (
        predictions.practice_demand_forecast(spark, write_tables(tmp_path, needs=needs))
        .toArrow()
        .to_pandas()
    )
    weekly_totals = forecast.groupby("practice_key")["forecast_requests"].sum()
    assert weekly_totals["lab"] == pytest.approx(1, rel=0.02)
    assert 1e-4 < abs(weekly_totals["icu"] - weekly_totals["lab"]) < 0.1


def test_unmet_need_risk_uses_all_linked_facilities(spark, tmp_path):
    outcomes = {"short": "No", "served": "Yes"}
    training_needs = [
        make_need(f"{key}{n}", [key], None, "ICU", needs_met=met)
        for key, met in outcomes.items()
        for n in range(40)
    ]
    links_by_need = {
        "short": ["short"],
        "dangling": ["gone", "short"],
        "both": ["served", "short"],
        "served": ["served"],
    }
    data_dir = write_tables(
        tmp_path,
        facilities=[facility(key, key, None, facility_type=[key]) for key in outcomes],
        needs=training_needs
        + [
            make_need(key, links, None, "ICU", created_at=CUTOFF)
            for key, links in links_by_need.items()
        ],
    )
    risk = collect_by_key(
        predictions.unmet_need_risk(spark, data_dir, CUTOFF), "need_id", "probability"
    )
    assert risk["dangling"] == risk["short"] > risk["both"] > risk["served"]


def test_suggestions_rank_by_manual_tags_and_exclude_sent_matched_or_hired_candidates(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        facilities=[
            facility("old", "Old", ["North"]),
            facility("new", "New", ["North"]),
        ],
        needs=[make_need("n1", ["new"], None, "ICU")],
        candidates=[
            *[
                make_candidate(key, ["Lab"], ["South"])
                for key in ("picked", "neighbour", "already sent")
            ],
            make_candidate("hired", ["Lab"], ["South"], hired="true"),
            make_candidate("matched", ["ICU"], ["North"]),
            make_candidate("far away", ["Lab"], ["West"]),
        ],
        candidate_tags=[make_tag("t1", ["old"], ["picked", "hired", "already sent"])],
        tracking=[make_mailing("k1", "new", ["already sent"])],
    )
    suggestions_df = predictions.suggest_candidate_tags(spark, data_dir)
    assert collect_by_key(suggestions_df, "place", "candidate_id") == {
        1: "picked",
        2: "neighbour",
        3: "far away",
    }


def test_suggestions_rank_requested_practice_first_for_facility_without_region(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        facilities=[facility("f", "Nowhere", None)],
        needs=[make_need("n1", ["f"], None, "ER", "ICU")],
        candidates=[
            make_candidate("a", ["Lab"], ["South"]),
            make_candidate("b", ["icu"], None),
        ],
    )
    assert collect_by_key(
        predictions.suggest_candidate_tags(spark, data_dir), "place", "candidate_id"
    ) == {1: "b", 2: "a"}


def test_suggestions_match_brute_force_top_k(spark, odd_rows, odd_dir, monkeypatch):
    monkeypatch.setattr("matchflow.models.tag_suggestions.FIRST_DEPTH", 2)
    regions = defaultdict(set)
    practices = defaultdict(set)
    for label_use in run_sql_definition("label_uses", odd_dir):
        if label_use["role"].endswith("region"):
            regions[label_use["id"]].add(label_use["key"])
        elif label_use["role"] == "candidate_practice":
            practices[label_use["id"]].add(label_use["key"])
    for need in run_sql_definition("latest_need", odd_dir):
        areas = [
            need[f"practice_area_{slot}"]
            for slot in "123"
            if need["practice_area_1"] is not None
        ]
        practices[need["facility_id"]] = {
            area.strip(" ").encode().lower().decode() for area in set(areas) - {None}
        }
    sent_pairs = pairs_in(odd_dir, "send_history")
    manual_pairs = {
        (fac_id, cand_id)
        for fac_id, cand_id in sent_pairs
        if not regions[fac_id] & regions[cand_id]
    } | pairs_in(odd_dir, "tagged_matches")
    region_flows = defaultdict(
        Counter,
        {
            region: Counter([region])
            for region_set in regions.values()
            for region in region_set
        },
    )
    for fac_id, cand_id in manual_pairs:
        for fac_region, cand_region in product(regions[fac_id], regions[cand_id]):
            region_flows[fac_region][cand_region] += (
                1 / len(regions[fac_id]) / len(regions[cand_id])
            )
    available_ids = [
        row["id"]
        for row in odd_rows["candidates"]
        if row["hired"] is None and row["unavailable"] is None
    ]
    popularity = {
        key: 1 + sum(cand_id == key for _, cand_id in manual_pairs)
        for key in available_ids
    }
    region_popularity = Counter(
        cand_region
        for cand_id in available_ids
        for cand_region in regions[cand_id]
        for _ in range(popularity[cand_id])
    )

    def score(fac_id, cand_id):
        region_pairs = product(regions[fac_id], regions[cand_id])
        probabilities = [
            region_flows[a][b] / region_flows[a].total() / region_popularity[b]
            for a, b in region_pairs
        ]
        return (
            max([0.1 / sum(popularity.values()), *probabilities])
            * popularity[cand_id]
            * (2 if practices[fac_id] & practices[cand_id] else 1)
        )

    known_pairs = sent_pairs | pairs_in(odd_dir)
    suggestions = sorted(
        collect_rows(predictions.suggest_candidate_tags(spark, odd_dir)),
        key=lambda row: row["place"],
    )
    for fac_id in collect_by_key(
        run_sql_definition("list_facilities_in_need", odd_dir), "facility_id"
    ):
        top_scores = sorted(
            filter(
                None,
                (
                    score(fac_id, cand_id)
                    for cand_id in available_ids
                    if (fac_id, cand_id) not in known_pairs
                ),
            ),
            reverse=True,
        )[:5]
        assert [
            score(fac_id, row["candidate_id"])
            for row in suggestions
            if row["facility_id"] == fac_id
        ] == pytest.approx(top_scores)


def test_suggestion_recall_on_held_out_tags_beats_popularity_baseline(
    spark, large_sample_dir, tmp_path
):
    tables = read_tables(large_sample_dir)
    available_ids = {
        row["id"]
        for row in tables["candidates"]
        if row["hired"] is None and row["unavailable"] is None
    }
    manual_pairs = pairs_in(large_sample_dir, "tag_bypass_audit")
    holdout_facilities = set(
        random.Random(1).sample(sorted({key for key, _ in manual_pairs}), 150)
    )
    for table, link_col in {
        "candidate_tags": "authorized_facilities",
        "tracking": "facility",
    }.items():
        tables[table] = [
            row
            | {
                link_col: [
                    key for key in row[link_col] or [] if key not in holdout_facilities
                ]
            }
            for row in tables[table]
        ]

    data_dir = write_tables(tmp_path, **tables)
    suggestions = collect_rows(predictions.suggest_candidate_tags(spark, data_dir))
    assert max(Counter(row["facility_id"] for row in suggestions).values()) == 5
    holdout_pairs = {
        pair
        for pair in manual_pairs
        if pair[0] in holdout_facilities and pair[1] in available_ids
    }
    recall = len(
        holdout_pairs
        & {(row["facility_id"], row["candidate_id"]) for row in suggestions}
    ) / len(holdout_pairs)
    assert recall > 100 * 5 / len(available_ids)
    most_tagged = dict(
        Counter(
            cand_id
            for _, cand_id in pairs_in(data_dir, "tagged_matches")
            if cand_id in available_ids
        ).most_common(5)
    )
    assert recall > sum(cand_id in most_tagged for _, cand_id in holdout_pairs) / len(
        holdout_pairs
    )
