"""Test that incomplete fetches are detected and excluded. The malformed pages are synthetic."""

import json

import pytest

from matchflow.jobs import refresh
from matchflow.queries import ingest
from matchflow.sources.tables import read_records, read_table
from tests.support import collect_by_key, utc, write_tables


def make_page(page_no, time_parts, *ids, table="needs", **body_fields):
    body = json.dumps(
        {
            "records": [
                {"id": key, "fields": {"Needs Met": f"page {page_no}"}} for key in ids
            ],
            **body_fields,
        }
    )
    return {
        "page_no": page_no,
        "source_table": table,
        "fetched_at": utc(2021, 4, 26, *time_parts),
        "body": body,
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    pages = [
        *[
            make_page(1, (1, 0), "a", "b", offset="more"),
            make_page(2, (1, 59, 59), "c", ""),
        ]
        * 2,
        *[make_page(3, (2, 0), "a"), make_page(4, (2, 1), "d", offset='itr "7"/é')],
        *[
            make_page(5, (3,), "b", offset="more"),
            make_page(6, (3,)) | {"body": '{"offset":"x","records":[{"id'},
        ],
        *[make_page(7, (4,)) | {"body": None}, make_page(8, (4,), "c", offset="")],
        *[
            make_page(9, (5,), offset=12),
            make_page(10, (2,), "a", table="facilities", offset=None),
        ],
    ]
    return write_tables(tmp_path_factory.mktemp("fetches"), record_pages=pages)


def test_last_page_determines_fetch_completion(spark, folder):
    fetches = collect_by_key(
        ingest.load_finished_fetches(spark, folder), "last_page_no"
    )
    assert {
        last_page_no: tuple(row.values())[1:] for last_page_no, row in fetches.items()
    } == {
        2: (utc(2021, 4, 26, 1), 2, 0, 3, 2, None, "complete", 2),
        4: (utc(2021, 4, 26, 2), 2, 0, 2, 4, 'itr "7"/é', "cut_short", 0),
        6: (utc(2021, 4, 26, 3), 2, 1, 1, 6, None, "cut_short", 0),
        8: (utc(2021, 4, 26, 4), 2, 1, 1, 8, None, "damaged", 1),
        9: (utc(2021, 4, 26, 5), 1, 0, 0, 9, None, "complete", 0),
        10: (utc(2021, 4, 26, 2), 1, 0, 1, 10, None, "complete", 1),
    }


def test_finished_only_refresh_skips_incomplete_fetches_and_lists_refetches(
    spark, folder, tmp_path
):
    inputs = read_records(spark, folder), read_table(spark, folder, "record_pages")
    version = refresh.refresh_tables(*inputs, str(tmp_path), finished_only=True)
    assert collect_by_key(
        read_table(spark, version, "needs"), "id", "needs_met"
    ) == dict(a="page 1", b="page 1", c="page 8")
    refetch_df = refresh.read_output(spark, version, refresh.TO_REFETCH)
    assert collect_by_key(refetch_df, "last_page_no", "open_cursor") == {
        4: 'itr "7"/é',
        6: None,
        8: None,
    }
    quarantine_df = refresh.read_output(spark, version, refresh.QUARANTINE)
    assert collect_by_key(quarantine_df, "page_no", "reason") == {
        2: "no_id",
        6: "bad_json",
        7: "no_body",
    }
