"""Test report queries against small, hand-computed examples, with a focus on boundary conditions."""

import json
from datetime import date, timedelta

import pytest

from matchflow.queries import ingest, insights, mailings, matches
from tests.small_market import (
    TABLES,
    make_candidate,
    facility,
    make_mailing,
    make_need,
    make_tag,
)
from tests.support import assert_same_rows, utc, write_tables

ONE_MICROSECOND = timedelta(microseconds=1)


def april_timestamp(day, *time):
    """Return a UTC timestamp in April 2021. April 5 is a Monday."""
    return utc(2021, 4, day, *time)


def make_page(page_no, *versions, table="needs"):
    body = json.dumps(
        {"records": [{"id": "r1", "fields": fields} for fields in versions]}
    )
    return {
        "page_no": page_no,
        "source_table": table,
        "fetched_at": april_timestamp(page_no),
        "body": body,
    }


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected, **tables):
        result_df = query(spark, write_tables(tmp_path, **tables))
        assert_same_rows(
            result_df,
            [dict(zip(result_df.columns, row, strict=True)) for row in expected],
        )

    return assert_query_result


def test_turnover_compares_with_previous_list_and_breaks_ties_by_id(check):
    second_mailing = make_mailing(
        "k2", "f", ["b", "c", "c", None], created_at=april_timestamp(6)
    )
    log = [
        make_mailing("k9", "f", ["a", "b"], created_at=april_timestamp(5)),
        *[
            second_mailing,
            second_mailing,
            make_mailing("k3", "f", ["a", "c"], created_at=april_timestamp(6)),
        ],
        make_mailing(
            "k4", "f", ["z"], created_at=april_timestamp(7), mailing_type="Manual"
        ),
        make_mailing("k5", "f", [], created_at=april_timestamp(8))
        | {"candidates": None},
    ]
    expected = [
        ("k9", None, 0, 2, 0, 2),
        ("k2", "k9", 1, 1, 1, 1),
        ("k3", "k2", 1, 1, 1, 0),
        ("k5", "k3", 0, 0, 2, 0),
    ]
    check(insights.list_turnover, [("f", *row) for row in expected], tracking=log)


def test_mailing_is_due_only_for_records_created_before_weekday_1pm_cutoff(check):
    run_at = april_timestamp(9, 13)
    check(
        insights.missed_mailings,
        [
            (date(2021, 4, 9), "early", "n1"),
            (date(2021, 4, 12), "sharp", "n2"),
            (date(2021, 4, 12), "new", "n1"),
        ],
        facilities=[
            *[facility(key, key, None) for key in ("early", "sharp")],
            facility("new", "New", None, created_at=run_at),
            facility("mute", "Mute", None, contact_email=""),
        ],
        needs=[
            make_need(
                "n1",
                ["early", "new", "mute"],
                None,
                created_at=run_at - ONE_MICROSECOND,
            ),
            make_need("n2", ["sharp"], None, created_at=run_at),
        ],
        tracking=[
            make_mailing("k1", "early", [], created_at=run_at, mailing_type="Manual"),
            make_mailing(
                "k2", "early", [], created_at=april_timestamp(13) - ONE_MICROSECOND
            ),
        ],
    )


def test_response_window_starts_at_5pm_inclusive_and_ends_24_hours_later_exclusive(
    check,
):
    reminder_at = april_timestamp(5, 17)
    deadline = april_timestamp(6, 17)
    response_times = dict(
        before=reminder_at - ONE_MICROSECOND,
        sharp=reminder_at,
        last=deadline - ONE_MICROSECOND,
        late=deadline,
        new=reminder_at,
    )
    check(
        insights.reminder_response_rates,
        [(reminder_at, 4, 2, 1, 0.5)],
        facilities=[
            facility(
                key,
                key,
                None,
                created_at=reminder_at - ONE_MICROSECOND * (key != "new"),
            )
            for key in response_times
        ],
        needs=[
            make_need(key + suffix, [key], None, created_at=ts)
            for key, ts in response_times.items()
            for suffix in "12"
        ],
    )


def test_open_demand_carries_forward_and_is_not_superseded_by_older_request(check):
    check(
        insights.daily_open_demand,
        [
            (date(2021, 4, 5), "icu", 2),
            (date(2021, 4, 6), "icu", 2),
            (date(2021, 4, 7), "icu", 1),
        ],
        facilities=[facility(key, key, None) for key in "fg"],
        needs=[
            make_need(
                "n1",
                ["f", "g", "gone"],
                "2021-04-05",
                "ICU",
                " icu",
                created_at=april_timestamp(6) - ONE_MICROSECOND,
            ),
            make_need("n2", ["f"], "2021-04-01", "Lab", created_at=april_timestamp(6)),
            make_need(
                "n3", ["g"], "2021-04-05", None, "ER", created_at=april_timestamp(7)
            ),
        ],
    )


def test_unmet_need_spells_order_by_request_time_and_break_ties_by_id(check):
    responses = [
        ("n1", 5, None),
        ("n2", 6, "No"),
        ("n3", 7, "no"),
        ("n4", 8, None),
        ("n5", 8, "Yes"),
        ("n6", 8, "No"),
    ]
    needs = [
        make_need(key, ["f", "f"], f"2021-04-0{day}", needs_met=needs_met)
        for key, day, needs_met in responses
    ]
    expected = [
        (1, april_timestamp(5), april_timestamp(7), 2, 172_800),
        (2, april_timestamp(8), april_timestamp(8), 1, 0),
        (3, april_timestamp(8), None, 1, None),
    ]
    tables = dict(
        facilities=[facility("f", "F", None)],
        needs=[*needs, make_need("n7", ["f"], "soon", needs_met="Yes")],
    )
    check(insights.unmet_need_spells, [("f", *row) for row in expected], **tables)


def test_need_is_active_from_its_request_time_inclusive(check):
    check(
        insights.need_in_force_at_mailing,
        [
            ("k0", "f", None, None, None),
            ("k1", "f", "n2", 0, False),
            ("k2", "f", "n2", 59, False),
        ],
        needs=[
            make_need("n1", ["f"], "2021-04-05T13:00:00Z"),
            make_need("n2", ["f"], "2021-04-05T15:00+02:00", needs_met="Yes"),
        ],
        tracking=[
            make_mailing(f"k{i}", "f", [], created_at=ts)
            for i, ts in enumerate(
                [
                    april_timestamp(5, 13) - ONE_MICROSECOND,
                    april_timestamp(5, 13),
                    april_timestamp(5, 13, 1) - ONE_MICROSECOND,
                ]
            )
        ],
    )


def test_rollup_subtotals_use_distinct_counts_and_weeks_start_on_monday(check):
    sunday_mailing = make_mailing(
        "k1", "f", ["a", "b"], created_at=april_timestamp(12) - ONE_MICROSECOND
    )
    region_rows = [
        ("region_week", "2021-04-05", 1, 1, 2),
        ("region_week", "2021-04-12", 1, 1, 1),
    ]
    region_rows.append(("region", "(all)", 2, 1, 2))
    monday_mailings = [
        make_mailing(key, key, candidate_ids, created_at=april_timestamp(12))
        for key, candidate_ids in dict(f=["a"], g=[], gone=["z"]).items()
    ]
    check(
        insights.mailing_volume_rollup,
        [
            *[
                (level, region, *rest)
                for region in ("north", "south")
                for level, *rest in region_rows
            ],
            ("region_week", "(none)", "2021-04-12", 1, 1, 0),
            ("region", "(none)", "(all)", 1, 1, 0),
            ("week", "(all)", "2021-04-05", 1, 1, 2),
            ("week", "(all)", "2021-04-12", 2, 2, 1),
            ("total", "(all)", "(all)", 3, 2, 2),
        ],
        facilities=[
            facility("f", "F", ["North", " north", "South"]),
            facility("g", "G", [None]),
        ],
        tracking=[sunday_mailing, sunday_mailing, *monday_mailings],
    )


def test_no_match_reason_is_first_rule_that_leaves_no_candidates(check):
    regions = dict(
        a=["North"],
        b=[None],
        c=["Void"],
        d=["South"],
        e=["West"],
        f=["North"],
        g=["North"],
    )
    check(
        matches.no_match_reasons,
        [
            ("a", "no_practice", 2, 0, 0),
            ("b", "no_region", 0, 0, 0),
            ("c", "nobody_in_region", 0, 0, 0),
            ("d", "nobody_in_practice", 1, 0, 0),
            ("e", "all_taken", 1, 1, 0),
            ("f", "nursing_home_rule", 2, 2, 1),
        ],
        facilities=[
            facility(
                key, key, regions[key], facility_type=["Nursing Home"] * (key == "f")
            )
            for key in regions
        ],
        needs=[
            make_need("n1", ["a"], None, None, "ICU"),
            make_need("n2", list("bcdefg"), None, "ICU"),
        ],
        candidates=[
            make_candidate("c1", ["ICU"], ["North"]),
            make_candidate("c2", ["Lab"], ["South"]),
            make_candidate("c3", ["ICU"], ["West", "North"], hired=""),
        ],
    )


def test_shortlist_ranks_by_unsent_then_fewest_matching_facilities_then_id(check):
    candidate_ids = [f"c{i:02d}" for i in range(12)]
    ranked_rows = [
        *[(key, "No", 1) for key in candidate_ids[4:]],
        ("c03", "No", 2),
        ("c00", "Yes", 1),
    ]
    check(
        matches.candidate_shortlists,
        [
            ("g", 1, "c03", "No", 2),
            *[("f", rank, *row) for rank, row in enumerate(ranked_rows, start=1)],
        ],
        facilities=[facility("f", "F", ["North"]), facility("g", "G", None)],
        needs=[make_need("n1", ["f", "g"], None, "ICU")],
        candidates=[make_candidate(key, ["ICU"], ["North"]) for key in candidate_ids],
        candidate_tags=[make_tag("t1", ["g"], ["c03"])],
        tracking=[make_mailing("k1", "f", candidate_ids[:3])],
    )


def test_schema_drift_deduplicates_pages_and_breaks_ties_by_first_seen_type(check):
    first_page = make_page(1, {"Zip": "1"}, {"zip": None, " ZIP": "2"})
    check(
        ingest.schema_drift,
        [
            (
                "needs",
                "zip",
                "string",
                2,
                2,
                april_timestamp(1),
                april_timestamp(1),
                False,
            ),
            (
                "needs",
                "zip",
                "number",
                2,
                1,
                april_timestamp(2),
                april_timestamp(3),
                True,
            ),
        ],
        record_pages=[
            first_page,
            first_page,
            make_page(2, {"Zip": 3}),
            make_page(3, {"Zip": 4}),
        ],
    )


def test_change_log_ignores_formatting_only_differences(check):
    last_page = make_page(3, {"Area": "ER", "Met": "Yes"}, {"Area": "ER", "Met": None})
    check(
        ingest.record_change_log,
        [
            (3, 0, "area", "needs", "r1", "ICU", "ER", "changed"),
            (3, 0, "met", "needs", "r1", None, "Yes", "set"),
            (3, 1, "met", "needs", "r1", "Yes", None, "cleared"),
        ],
        record_pages=[
            last_page,
            last_page,
            make_page(1, {"Area": "ICU"}),
            make_page(2, {" AREA": ["ICU"]}),
            make_page(4, {}, table="tracking"),
        ],
    )


def test_tracking_log_audit_reports_each_issue_once(check):
    valid_mailing = make_mailing("sound", "f", ["a"], email_address="f@x.example")
    overrides_by_issue = {
        "repeated_row": {},
        "no_facility": {"facility": [None]},
        "several_facilities": {"facility": ["f", "gone"]},
        "no_count": {"candidate_count": None},
        "count_mismatch": {"candidates": ["a", None], "candidate_count": 2},
        "repeated_candidate": {"candidates": ["a", "a"], "candidate_count": 2},
        "no_address": {"email_address": ""},
        "address_changed": {"email_address": "F@x.example"},
    }
    log = [
        valid_mailing | {"id": issue} | overrides
        for issue, overrides in overrides_by_issue.items()
    ]
    padded_email_facility = facility("f", "F", None, contact_email=" F@X.example\xa0")
    tables = dict(
        facilities=[padded_email_facility], tracking=[valid_mailing, log[0], *log]
    )
    check(
        insights.tracking_log_audit,
        [(issue, issue, valid_mailing["created_at"]) for issue in overrides_by_issue],
        **tables,
    )


LINKED_TABLES = dict(
    facilities=[
        facility("f", "F", None),
        facility("g", "G", None, approved=None, contact_email="F@x.example "),
    ],
    candidates=[make_candidate(key, None, None) for key in "ab"],
    needs=[make_need("n1", ["F", None], None)],
    candidate_tags=[make_tag("t1", ["f"], ["x", "x"])],
    tracking=[
        *[
            make_mailing(
                "k2",
                "f",
                ["a", "a", "x"],
                email_address="one",
                created_at=april_timestamp(5),
            )
        ]
        * 2,
        make_mailing(
            "k1", "g", ["a", "x"], email_address="One", created_at=april_timestamp(6)
        )
        | {"facility": ["g", "gone", "f"]},
    ],
)


def test_disclosure_audit_counts_distinct_mailings_facilities_and_addresses(check):
    check(
        insights.candidate_disclosure_audit,
        [("a", 2, 3, 1, 1, 2, april_timestamp(6)), ("b", 0, 0, 0, 0, 0, None)],
        **LINKED_TABLES,
    )


def test_dangling_links_reports_ids_without_exact_match(check):
    expected = [
        ("needs.facility", "F", 1, "n1", utc(2020, 3, 1)),
        ("candidate_tags.candidates", "x", 1, "t1", utc(2020, 3, 1)),
        ("tracking.facility", "gone", 1, "k1", april_timestamp(6)),
        ("tracking.candidates", "x", 2, "k1", april_timestamp(6)),
    ]
    check(insights.dangling_links, expected, **LINKED_TABLES)


def test_unnest_links_removes_duplicates(check):
    links = {
        "needs.facility": ["n1 F"],
        "candidate_tags.authorized_facilities": ["t1 f"],
        "candidate_tags.candidates": ["t1 x"],
        "tracking.facility": ["k2 f", "k1 g", "k1 gone", "k1 f"],
        "tracking.candidates": ["k2 a", "k2 x", "k1 a", "k1 x"],
    }
    expected = [
        (
            link_name,
            source_id,
            "candidates" if link_name.endswith("candidates") else "facilities",
            target_id,
        )
        for link_name in links
        for source_id, target_id in map(str.split, links[link_name])
    ]
    check(insights.unnest_links, expected, **LINKED_TABLES)


def test_send_history_counts_distinct_mailings_to_existing_facilities(check):
    send_stats = {
        "f": (2, april_timestamp(5), april_timestamp(6)),
        "g": (1, april_timestamp(6), april_timestamp(6)),
    }
    check(
        insights.send_history,
        [
            (facility_id, candidate_id, *send_stats[facility_id])
            for facility_id in send_stats
            for candidate_id in "ax"
        ],
        **LINKED_TABLES,
    )


def test_notify_once_suppresses_consecutive_no_candidate_notices_using_logged_counts(
    check,
):
    log = [
        make_mailing(f"k{i}", "f", [], candidate_count=count)
        for i, count in enumerate([0, 0, None, 3, 0])
    ]
    actions = {
        "k0": "no_candidates",
        "k1": "suppressed",
        "k3": "candidate_list",
        "k4": "no_candidates",
    }
    expected = [
        ("f", key, sequence_no, actions[key])
        for sequence_no, key in enumerate(actions, start=1)
    ]
    check(insights.notify_once, expected, tracking=log * 2)


SPELLING_VARIANT_TABLES = dict(
    facilities=[
        facility("f", "F", ["North", "North"]),
        facility("g", "G", ["North\t"]),
    ],
    candidates=[
        make_candidate("a", ["ICU"], [" NORTH"]),
        make_candidate("b", None, ["North"]),
    ],
)


def test_label_audit_flags_labels_unmatched_after_lowercasing_and_trimming_spaces(
    check,
):
    expected = [
        ("region", "North", "north", 1, 1, False),
        ("region", " NORTH", "north", 0, 1, False),
        ("region", "North\t", "north\t", 1, 0, True),
        ("practice", "ICU", "icu", 0, 1, True),
    ]
    check(insights.label_spelling_audit, expected, **SPELLING_VARIANT_TABLES)


def test_label_fixes_are_suggested_only_for_unmatched_spellings(check):
    check(
        insights.label_fix_suggestions,
        [("region", "North\t", 1, "North")],
        **SPELLING_VARIANT_TABLES,
    )


def test_tag_bypass_audit_flags_each_overridden_rule(check):
    expected = [
        ("f2", "c4", True, False, False, False, True),
        ("f5", "c4", True, False, False, True, False),
    ]
    check(matches.tag_bypass_audit, expected, **TABLES)


def test_previously_sent_compat_marks_all_matches_as_sent(check):
    tables = TABLES | {"facilities": [facility("f8", "F", ["South"])]}
    check(matches.previously_sent_compat, [("f8", "c7", "F", "C7", "Yes")], **tables)


def test_contactable_facilities_detects_shared_email_after_normalization(check):
    check(
        insights.contactable_facilities,
        [("f", "f@x.example", True, 2), ("g", "f@x.example", False, 2)],
        **LINKED_TABLES,
    )


def test_open_need_is_stale_strictly_after_one_week(check):
    late_mailing = make_mailing(
        "k2", "f", ["b", "c"], created_at=april_timestamp(8) + ONE_MICROSECOND
    )
    check(
        insights.stale_open_needs,
        [("f", "n1", april_timestamp(1), 1, 2, late_mailing["created_at"])],
        facilities=[facility("f", "F", None)],
        needs=[make_need("n1", ["f"], None, created_at=april_timestamp(1))],
        tracking=[
            make_mailing("k1", "f", ["a"], created_at=april_timestamp(8)),
            late_mailing,
            late_mailing,
        ],
    )


def test_mailing_plan_reports_action_per_facility(check):
    expected = [
        ("f1", "candidate_list", None, 4, True, False),
        ("f2", "candidate_list", None, 2, None, False),
        ("f3", "candidate_list", None, 3, None, False),
        ("f5", "candidate_list", None, 1, None, False),
        ("f6", "no_candidates", None, 0, None, True),
        ("f7", "suppressed", None, 0, True, True),
        ("f8", "skipped", "no_email", 1, None, None),
        ("fa", "rejected", "no_contact_name", 1, None, None),
    ]
    check(mailings.mailing_plan, expected, **TABLES)


def test_replay_uses_only_records_created_strictly_before_mailing(check):
    sent_at = april_timestamp(6, 13)
    candidate_ids = [
        "fits",
        "fits",
        "hired",
        "just in",
        "tagged",
        "tagged late",
        "gone",
        None,
    ]
    check(
        insights.replay_logged_mailings,
        [
            ("k0", "f", None, 0, 0, 0, 0, 1),
            ("k1", "f", "n1", 2, 1, 1, 1, 2),
            ("k2", "f", "n2", 0, 0, 0, 0, 1),
        ],
        facilities=[facility("f", "F", ["North"])],
        needs=[
            make_need("n1", ["f"], "2021-04-05", "ICU", created_at=april_timestamp(5)),
            make_need(
                "n2", ["f"], "2021-04-06", "ICU", created_at=sent_at, needs_met="Yes"
            ),
        ],
        candidates=[
            *[
                make_candidate(
                    key, ["ICU"], ["North"], created_at=sent_at - ONE_MICROSECOND
                )
                for key in ("fits", "left out")
            ],
            make_candidate("hired", ["ICU"], ["North"], hired="true"),
            make_candidate("just in", ["ICU"], ["North"], created_at=sent_at),
            *[make_candidate(key, None, None) for key in ("tagged", "tagged late")],
        ],
        candidate_tags=[
            make_tag("t1", ["f"], ["tagged", "fits"]),
            make_tag("t2", ["f"], ["tagged late"]) | {"created_at": sent_at},
        ],
        tracking=[
            make_mailing("k0", "f", ["tagged"], created_at=april_timestamp(5)),
            *[make_mailing("k1", "f", candidate_ids, created_at=sent_at)] * 2,
            make_mailing("k2", "f", ["hired"], created_at=sent_at + ONE_MICROSECOND),
        ],
    )
