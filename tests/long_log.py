"""The small market dataset with a synthetic tracking log whose candidate lists dominate the data size."""

import json
import random

from matchflow.sources.tables import RECORD_TABLES
from tests.small_market import TABLES, make_mailing
from tests.support import utc, write_tables

N_MAILINGS, LIST_LENGTH, ID_LENGTH = 100, 1000, 64
LOG_BYTES = N_MAILINGS * LIST_LENGTH * ID_LENGTH


def write_long_log(output_dir):
    """Write the tables with mailing k1 duplicated and one record page that replaces k0's candidate list with c2."""
    rng = random.Random(1)
    unknown_candidate_ids = [
        rng.randbytes(ID_LENGTH // 2).hex() for _ in range(LIST_LENGTH)
    ]
    mailings = [
        make_mailing(f"k{i}", "f1", unknown_candidate_ids)
        for i in [*range(N_MAILINGS), 1]
    ]
    updated_record = {
        "id": "k0",
        "fields": {"Facility": ["f1"], "Candidates": ["c2"]},
        "createdTime": "2021-04-26T05:00:00.000Z",
    }
    body = json.dumps({"records": [updated_record]})
    page = {
        "page_no": 1,
        "source_table": "tracking",
        "fetched_at": utc(2021, 4, 26),
        "body": body,
    }
    base_tables = {name: TABLES[name] for name in RECORD_TABLES}
    return write_tables(
        output_dir, **base_tables | {"tracking": mailings, "record_pages": [page]}
    )
