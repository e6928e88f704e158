"""A synthetic market dataset small enough to verify by hand, with one facility or candidate per rule."""

from tests.odd_tables import make_settings_rows
from tests.support import utc

_DEFAULT_CREATED_AT = {"created_at": utc(2020, 3, 1)}


def facility(record_id, name, region, **overrides):
    contact = {
        "contact_name": f"Contact {record_id}",
        "contact_email": f"{record_id}@x.example",
        "approved": True,
    }
    return {
        "id": record_id,
        "facility_name": name,
        "region": region,
        **contact,
        **_DEFAULT_CREATED_AT,
        **overrides,
    }


def make_need(record_id, facility_ids, requested_at, *practice_areas, **overrides):
    practice_fields = {
        f"practice_area_{slot}": area
        for slot, area in enumerate(practice_areas, start=1)
    }
    return {
        "id": record_id,
        "facility": facility_ids,
        "time_requested": requested_at,
        **practice_fields,
        **_DEFAULT_CREATED_AT,
        **overrides,
    }


def make_candidate(record_id, practices, regions, **overrides):
    match_fields = {
        "high_priority_health_care_practice": practices,
        "regional_availability": regions,
    }
    return {
        "id": record_id,
        "name": record_id.upper(),
        **match_fields,
        **_DEFAULT_CREATED_AT,
        **overrides,
    }


def make_tag(record_id, facility_ids, candidate_ids):
    return {
        "id": record_id,
        "authorized_facilities": facility_ids,
        "candidates": candidate_ids,
        **_DEFAULT_CREATED_AT,
    }


def make_mailing(record_id, facility_id, candidate_ids, **overrides):
    candidate_fields = {
        "candidates": candidate_ids,
        "candidate_count": len(candidate_ids),
    }
    return {
        "id": record_id,
        "facility": [facility_id],
        "mailing_type": "Candidate List",
        **candidate_fields,
        **_DEFAULT_CREATED_AT,
        **overrides,
    }


TABLES = {
    "facilities": [
        facility(
            "f1",
            " General ",
            ["North", "South"],
            contact_email=" Ops@General.example ",
            suppress_no_candidates_email=True,
        ),
        facility("f2", "Oaks", ["north "], facility_type=["Nursing Home"]),
        facility(
            "f3",
            "Mixed",
            ["North"],
            facility_type=["Nursing Home", "Hospital"],
            approved=None,
        ),
        facility("f4", "Met", ["North"]),
        facility("f5", "Gap/East", ["North"], facility_type=[]),
        facility("f6", "Quiet", ["West"], contact_email=" Quiet@X.example"),
        facility("f7", "Muted", None, suppress_no_candidates_email=True),
        facility("f8", "No address", ["South"], contact_email=None),
        facility("f9", "No need", ["North"], approved=False),
        facility("fa", "No contact", ["South"], contact_name=None),
    ],
    "needs": [
        make_need(
            "n1", ["f1"], "2020-04-01T12:00:00.000Z", "Dialysis", needs_met="Yes"
        ),
        make_need("n2", ["f1"], "2020-04-02T10:00:00-05:00", "ICU", "ER", "Lab"),
        make_need(
            "n3", ["f1"], "2020-04-02T12:00:00.000Z", "Dialysis", needs_met="Yes"
        ),
        make_need(
            "n4",
            ["f2", "f3", "f4", "f5", "f6", "f7"],
            "2020-04-02T00:00:00.000Z",
            "ICU",
            needs_met="No",
        ),
        make_need("n5", ["f4"], "2020-04-03", "ICU", needs_met="Yes"),
        make_need("n6", ["f5"], "2020-04-03", None, "ICU"),
        make_need("n7", ["f2"], "soon", "ER", needs_met="Yes"),
        make_need("n8", ["f8", "fa", "gone"], "2020-04-03T00:00:00.400Z", "ER"),
        make_need("n9", ["f8"], "2020-04-03T00:00:00.100Z", "Lab"),
    ],
    "candidates": [
        make_candidate(
            "c1", ["ICU", "ER"], ["North", "South"], retirement_home_availability="Yes"
        ),
        make_candidate("c2", [" icu "], ["NORTH"], retirement_home_availability="yes"),
        make_candidate("c3", ["ICU"], ["North"]),
        make_candidate(
            "c4", ["ICU"], ["North"], retirement_home_availability="No", hired="true"
        ),
        make_candidate("c5", ["ICU"], ["North"], hired="false"),
        make_candidate("c6", ["ER"], ["South"], unavailable="true"),
        make_candidate("c7", ["Lab"], ["South"], additional_practice_areas=["ER"]),
        make_candidate("c8", ["ICU"], None),
    ],
    "candidate_tags": [
        make_tag("t1", ["f2", "f5"], ["c4", "gone"]),
        make_tag("t2", ["f1", "f9"], ["c1"]),
    ],
    "tracking": [
        make_mailing("k1", "f1", ["c1", "c7"]),
        make_mailing("k2", "f1", ["c1"]),
        make_mailing("k3", "f5", ["c4"], mailing_type="Other"),
        make_mailing("k4", "f7", []),
    ],
    "app_settings": make_settings_rows(),
}
