"""Small random tables covering nulls, duplicates, ties, boundary timestamps and edge-case strings.

All names, addresses and malformed pages are synthetic.
"""

import json
import random
from datetime import timedelta

from matchflow.sources.tables import LIST, RECORD_TABLES, SCHEMAS
from tests.support import utc

REGIONS = [
    "North",
    "north ",
    " NORTH",
    "North\t",
    "South",
    "south",
    "Ñord",
    "ñord",
    "",
    "West, far",
    "(none)",
    "East",
]
PRACTICES = ["ICU", " icu", "ICU\xa0", "Lab", "lab", "Med/Surg", "", "Thérapie"]
NURSING_HOME = "Nursing Home"
FACILITY_TYPES = [[NURSING_HOME]] * 4 + [
    ["Hospital"],
    [NURSING_HOME.lower()],
    [NURSING_HOME, None],
    [NURSING_HOME, NURSING_HOME],
    [],
    None,
]
TEXTS = [
    None,
    "",
    " ",
    "007",
    'say "hi", ok',
    "a\\b\\",
    '\\"',
    "a\r\nb\nc\rd",
    "\n",
    "\xa0ünï 😀 ",
    "#1",
    '""',
    "x|y",
]
EMAIL_ADDRESSES = [
    None,
    "",
    " ",
    "Desk@Site.example",
    "\xa0ÉQUIPE@site.example\t",
    "desk@site.example",
    "other@site.example",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2021-4-2",
    "2021-02-30",
    "2021-04-20T24:00",
    "2021-04-20T10:00:60Z",
    "2021-04-20T10",
    "2021-04-20Z",
    " 2021-04-20",
    "2021-04-20\n",
    "2021-04-20T10:00:00+0530",
    "2021-04-20T10:00:00.",
]
TIME_FORMATS = [
    "%Y-%m-%d",
    "1021-%m-%d",
    "%Y-%m-%dT%H:%M",
    "%Y-%m-%dT%H:%MZ",
    "%Y-%m-%d %H:%M-00:30",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S.999999999Z",
    "%Y-%m-%dT%H:%M:%S.5+05:30",
    "%Y-%m-%dT%H:%M:%S-06:00",
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "<html>busy</html>",
    '{"error":{"type":"busy"}}',
    '{"records":{}}',
    '{"records":"[]"}',
    '{"Records":[]}',
    '[{"records":[]}]',
    '{"records":[]} and more',
    '{"records":[]}{"records":[]}',
    '{"records":[]},"more":1',
    "{'records':[]}",
    '{"records":[],1:2}',
    '{"records":[01]}',
    '{"records":[{"id":"f1","fields":{}},{"id":"f2","fields":{"Region":"No',
]
MALFORMED_RECORDS = [
    None,
    5,
    '{"id":"f1","fields":{}}',
    [{"id": "f1", "fields": {}}],
    {},
    {"id": "", "fields": {}},
    {"id": 17, "fields": {}},
    {"id": "f1"},
    {"id": "f1", "fields": None},
    {"id": "f1", "fields": "{}"},
    {"fields": [{"id": "f2"}], "id": "f1"},
]
EXTRA_FIELDS = {
    "Beds (approx.)": [12, 0, 2.5, "12"],
    "Área\xa0de  Servicio": TEXTS,
    "# `Shifts`": [[8, 10], [], [None], [True, "x"], 8],
    "Tested?": [True, False, "true", None, {"on": "2021", "dose": [1, 2]}, {}],
}
SETTINGS = {
    "needs_form_url": "https://forms.example/needs",
    "feedback_form_url": "https://forms.example/feedback",
    "candidates_template_id": "tpl-list",
    "no_candidates_template_id": "tpl-none",
    "needs_template_id": "tpl-needs",
    "send_email_from": "Desk@matching.example",
    "unsubscribe_group_id": "42",
}


def make_settings_rows(**overrides):
    entries = {**SETTINGS, **overrides}.items()
    return [
        {"seq": seq, "setting_key": key, "setting_value": value}
        for seq, (key, value) in enumerate(entries)
    ]


def generate_edge_case_tables(seed):
    """Generate every source table as a list of row dicts, keyed by table name."""
    generator = _TableGenerator(seed)
    row_counts = {
        "facilities": 60,
        "needs": 220,
        "candidates": 90,
        "candidate_tags": 14,
        "tracking": 420,
    }
    tables = {
        name: [generator.row(name, index) for index in range(n_rows)]
        for name, n_rows in row_counts.items()
    }
    all_regions = [*REGIONS, *map(str, range(150))]
    tables["facilities"][3]["region"] = all_regions
    tables["candidates"][3].update(
        regional_availability=all_regions,
        high_priority_health_care_practice=PRACTICES,
        hired=None,
        unavailable=None,
    )
    tables["record_pages"] = generator.pages(row_counts)
    tables["flag_updates"] = [generator.flag_update(seq) for seq in range(0, 120, 2)]
    for name in ("tracking", "record_pages", "flag_updates"):
        tables[name] += generator.choices(tables[name], k=20)
    tables["app_settings"] = make_settings_rows(
        **{
            " Needs_Template_ID\xa0": "\ttpl-needs-2\n",
            "SEND_EMAIL_FROM": None,
            "Two  Words": "",
            "": "x",
        }
    )
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


class _TableGenerator(random.Random):
    def instant(self):
        """Return a timestamp within a microsecond of a half hour, mostly in April 2021, so ties and boundary cases are common."""
        day = utc(2021, 4, 25) - timedelta(days=self.choice([*range(14), 42, 43]))
        hours = self.choice([0, 4.5, 5, 6, 12.5, 13, 13, 13.5, 17, 17.5])
        return day + timedelta(hours=hours, microseconds=self.choice([0, 0, 0, 1, -1]))

    def some(self, values, max_length):
        if self.random() < 0.07:
            return self.choice([None, [], [None]])
        return self.choices([*values, None], k=self.randint(1, max_length))

    def facility_ids(self, max_length=2):
        return self.some(
            [f"f{index}" for index in range(64)] + ["f0"] * 30 + ["F1", "f1 "],
            max_length,
        )

    def candidate_ids(self, max_length):
        return self.some(
            [f"c{index}" for index in [*range(96), *list(range(16)) * 25]], max_length
        )

    def row(self, table, index):
        prefix = {"candidate_tags": "g"}.get(table, table[0])
        return {
            "id": f"{prefix}{index}",
            **getattr(self, table)(),
            "created_at": self.instant(),
        }

    def facilities(self):
        return {
            "facility_name": self.choice([*TEXTS, "East/West\\Annex "]),
            "contact_name": self.choice([None, *TEXTS]),
            "contact_email": self.choice(EMAIL_ADDRESSES + EMAIL_ADDRESSES[2:]),
            "approved": self.choice([True, True, False, None]),
            "region": self.some([*REGIONS, "Island"], 2),
            "facility_type": self.choice(FACILITY_TYPES),
            "suppress_no_candidates_email": self.choice([True, False, None]),
        }

    def needs(self):
        valid_timestamp = self.instant().strftime(self.choice(TIME_FORMATS))
        return {
            "facility": self.facility_ids(),
            "time_requested": (
                valid_timestamp
                if self.random() < 0.8
                else self.choice(INVALID_TIMESTAMPS)
            ),
            **{
                f"practice_area_{slot}": self.choice(PRACTICES + [None] * slot**2)
                for slot in (1, 2, 3)
            },
            "needs_met": self.choice([None, "No"] * 6 + ["Yes", "no", "No ", ""]),
        }

    def candidates(self):
        form_fields = SCHEMAS["candidates"].fields[1:-1]
        return {
            **{
                field.name: (
                    self.some(TEXTS, 3)
                    if field.dataType == LIST
                    else self.choice(TEXTS)
                )
                for field in form_fields
            },
            "phone_number": self.choice(
                [None, "555-0100", f"+1 (000) 555-01{self.randrange(30):02d}"]
            ),
            "email_address": self.choice(
                [
                    "n/a",
                    f"p{self.randrange(30)}@x.example",
                    f" P{self.randrange(30)}@X.example",
                ]
            ),
            "high_priority_health_care_practice": self.some(PRACTICES, 3),
            "additional_practice_areas": self.some(PRACTICES, 2),
            "regional_availability": self.some(REGIONS, 3),
            "retirement_home_availability": self.choice(
                ["Yes", "Yes", "No", "yes", "Yes ", None]
            ),
            "hired": self.choice([None] * 12 + ["true", "false", ""]),
            "unavailable": self.choice([None] * 8 + ["true"]),
        }

    def candidate_tags(self):
        return {
            "authorized_facilities": self.facility_ids(4),
            "candidates": self.candidate_ids(6),
        }

    def tracking(self):
        candidate_ids = self.candidate_ids(12)
        return {
            "facility": self.facility_ids(),
            "mailing_type": self.choice(
                ["Candidate List"] * 8 + ["candidate list", "Manual Send", None]
            ),
            "email_address": self.choice(EMAIL_ADDRESSES),
            "candidates": candidate_ids,
            "candidate_count": self.choice(
                [len(candidate_ids or [])] * 4 + [0, 0, 0, -1, None]
            ),
        }

    def flag_update(self, seq):
        facility_id = self.choice(["f0", f"f{self.randrange(70)}"])
        return {
            "seq": seq,
            "facility_id": facility_id,
            "suppress": self.random() < 0.5,
            "updated_at": self.instant(),
        }

    def pages(self, row_counts):
        tables = self.choices(RECORD_TABLES, k=40)
        bodies = [(table, self.body(table, row_counts[table])) for table in tables]
        bodies += [(self.choice(RECORD_TABLES), body) for body in MALFORMED_BODIES]
        bodies += [
            ("facilities", json.dumps({"records": MALFORMED_RECORDS})),
            ("Needs", self.body("needs", 5)),
        ]
        self.shuffle(bodies)
        return [
            {
                "page_no": 3 * index,
                "source_table": table,
                "fetched_at": self.instant(),
                "body": body,
            }
            for index, (table, body) in enumerate(bodies)
        ]

    def body(self, table, n_existing_rows):
        indices = [
            self.choice([0, 1, n_existing_rows, self.randrange(n_existing_rows + 5)])
            for _ in range(self.randrange(7))
        ]
        page = {
            "offset": "next",
            "records": [self.record(table, index) for index in indices],
        }
        text = json.dumps(
            page, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        return text + self.choice(["", "\n"])

    def record(self, table, index):
        row = self.row(table, index)
        record = {
            "id": row.pop("id"),
            "createdTime": row.pop("created_at").strftime("%Y-%m-%dT%H:%M:%S.250Z"),
        }
        row |= {
            name: self.choice(values)
            for name, values in EXTRA_FIELDS.items()
            if self.random() < 0.4
        }
        fields = {}
        for column, value in row.items() if self.random() < 0.93 else ():
            name = column.replace("candidate_count", "count").replace(
                "_", self.choice([" ", "  ", "\xa0", "_"])
            )
            if self.random() < 0.1:
                fields[f"\t{name.upper()} "] = "overruled"
            if isinstance(value, list) and len(value) == 1 and self.random() < 0.5:
                value = value[0]
            if isinstance(value, int) and self.random() < 0.4:
                value = self.choice([0, 1, 0.0, 3.5, "", "false", "3", [], [0]])
            if value is not None or self.random() < 0.5:
                fields[self.choice([name, name.title()])] = value
        return {
            **record,
            "fields": fields,
            **self.choice([{}] * 8 + [{"createdTime": "never"}, {"createdTime": None}]),
        }
