"""Brute-force, pure-Python reference implementations of the steps that cannot be expressed in SQL."""

import json
from collections import defaultdict
from datetime import datetime

from matchflow.sources.tables import BOOLEAN, INTEGER, LIST, RECORD_TABLES, SCHEMAS


def value_text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, list):
        return ", ".join(
            value_text(element) for element in value if element is not None
        )
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse_latest_records(pages):
    """Return the latest valid version of each record as a typed row, keyed by table and id."""
    rows = defaultdict(dict)
    for page in sorted(pages, key=lambda page: page["page_no"]):
        if page["source_table"] in RECORD_TABLES:
            for record in _parse_valid_records(page["body"]):
                rows[page["source_table"]][record["id"]] = _to_typed_row(
                    record, page["source_table"]
                )
    return rows


def merge_fetched_records(tables):
    fetched = parse_latest_records(tables["record_pages"])
    merged = {
        name: {row["id"]: row for row in tables[name]} | fetched[name]
        for name in RECORD_TABLES
    }
    return tables | {name: list(rows.values()) for name, rows in merged.items()}


def first_come(facility_order, candidate_ranks, pairs, max_picks):
    adjacency, assignments = _build_adjacency_lists(pairs), {}
    for facility in facility_order:
        available = sorted(
            (
                candidate
                for candidate in adjacency[facility]
                if candidate not in assignments
            ),
            key=candidate_ranks.get,
        )
        assignments |= {
            candidate: (facility, pick_no)
            for pick_no, candidate in enumerate(available[:max_picks], start=1)
        }
    return [
        {"candidate_id": candidate_id, "facility_id": facility_id, "pick_no": pick_no}
        for candidate_id, (facility_id, pick_no) in assignments.items()
    ]


def max_matching_size(pairs):
    adjacency = _build_adjacency_lists(pairs)
    facility_by_candidate = {}

    def try_augment(facility, visited):
        for candidate in sorted(
            adjacency[facility], key=facility_by_candidate.__contains__
        ):
            if candidate not in visited:
                visited.add(candidate)
                if candidate not in facility_by_candidate or try_augment(
                    facility_by_candidate[candidate], visited
                ):
                    facility_by_candidate[candidate] = facility
                    return True
        return False

    return sum(try_augment(facility, set()) for facility in list(adjacency))


def _build_adjacency_lists(pairs):
    adjacency = defaultdict(list)
    for facility, candidate in pairs:
        adjacency[facility].append(candidate)
    return adjacency


def _parse_valid_records(body):
    try:
        page = json.loads(body)
    except (TypeError, ValueError):
        return []
    records = page.get("records") if isinstance(page, dict) else None
    return [
        record
        for record in (records if isinstance(records, list) else [])
        if isinstance(record, dict)
        and isinstance(record.get("id"), str)
        and record["id"]
        and isinstance(record.get("fields"), dict)
    ]


def _to_typed_row(record, table):
    fields = {
        "_".join(name.lower().split()): value
        for name, value in record["fields"].items()
    }
    fields["candidate_count"] = fields.get("count")
    row = {
        column.name: _cast_value(fields.get(column.name), column.dataType)
        for column in SCHEMAS[table]
    }
    try:
        created_at = datetime.fromisoformat(record.get("createdTime"))
    except (TypeError, ValueError):
        created_at = None
    return row | {"id": record["id"], "created_at": created_at}


def _cast_value(value, data_type):
    if value is None:
        return None
    if data_type == BOOLEAN:
        return bool(value)
    if data_type == INTEGER:
        return value if type(value) is int else None
    if data_type == LIST:
        return [
            value_text(element)
            for element in (value if isinstance(value, list) else [value])
        ]
    return value_text(value)
