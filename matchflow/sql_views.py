"""Expose a stored snapshot to SQL as five table views and a function that looks up a facility's candidates.

    SELECT name, phone_number, previously_sent FROM facility_candidates('rec123')

Registering a snapshot does not compute or write anything. A lookup is a filter on the
`facility_matches` view, which the optimiser pushes down to the facilities scan and to the other
tables before their candidate arrays are exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.lists import members
from matchflow.jobs.refresh import is_database, read_database
from matchflow.plans import documents
from matchflow.plans.demand import explode_criteria, facility_demand
from matchflow.plans.history import filter_known_facilities
from matchflow.plans.matching import RULE_VIOLATIONS, PAIR_KEY, mark_previously_sent
from matchflow.plans.supply import candidate_supply, offers
from matchflow.sources.tables import RECORD_TABLES, Records, read_records

# Salt the join to spread the candidates for each region and practice across this many tasks.
_NUM_SALTS = 16

FACILITY_CANDIDATES_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION facility_candidates(wanted STRING)
RETURNS TABLE
RETURN SELECT * EXCEPT (facility_id) FROM facility_matches WHERE facility_id = wanted
"""

FACILITY_OVERVIEW_SQL = """
WITH links AS (
    SELECT explode(facility) AS facility_id, 'need' AS kind, id FROM needs
    UNION SELECT explode(authorized_facilities), 'tag', id FROM candidate_tags
    UNION SELECT explode(facility), 'mailing', id FROM tracking
), linked AS (
    SELECT facility_id, count_if(kind = 'need') AS requests, count_if(kind = 'tag') AS tags,
        count_if(kind = 'mailing') AS mailings
    FROM links
    GROUP BY facility_id
), matched AS (
    SELECT f.id AS facility_id, count(*) AS match_count, count_if(c.previously_sent = 'No') AS new_count,
        array_join(sort_array(collect_list(c.id)), ',') AS candidate_ids
    FROM facilities f, LATERAL facility_candidates(f.id) c
    GROUP BY f.id
)
SELECT id AS facility_id, facility_name, zeroifnull(requests) AS requests, zeroifnull(tags) AS tags,
    zeroifnull(mailings) AS mailings, zeroifnull(match_count) AS match_count, zeroifnull(new_count) AS new_count,
    coalesce(candidate_ids, '') AS candidate_ids
FROM facilities
LEFT JOIN linked ON linked.facility_id = id
LEFT JOIN matched ON matched.facility_id = id
"""


def register_snapshot_views(spark: SparkSession, folder: str) -> None:
    """Register temp views for the five tables in `folder`, plus `facility_matches` and `facility_candidates(id)`.

    The folder holds either typed tables written by a refresh, or ids and JSON fields written by
    `generate_database`. `facility_candidates` returns the candidate columns and `previously_sent` for every
    rule or tag match, whether or not the facility is in need. It returns no rows for a null or unknown id.
    Registering another snapshot replaces the views and the function.
    """
    if is_database(spark, folder):
        tables = {name: read_database(spark, folder, name) for name in RECORD_TABLES}
        current_documents = documents.from_snapshot(read_database(spark, folder))
        records = Records(
            *[
                documents.to_typed_table(current_documents, name)
                for name in RECORD_TABLES
            ]
        )
    else:
        records = read_records(spark, folder)
        tables = records._asdict()
    for name, df in {**tables, "facility_matches": _facility_matches(records)}.items():
        df.createOrReplaceTempView(name)
    spark.sql(FACILITY_CANDIDATES_SQL)


def _facility_matches(records: Records) -> DataFrame:
    """Build all facilities' matches as one lazy plan, unlike `plans.matching`, which sizes and materializes its steps."""
    criteria = explode_criteria(facility_demand(records.facilities, records.needs))
    salted_offers = offers(candidate_supply(records.candidates)).withColumn(
        "salt", F.pmod(F.hash("candidate_id"), _NUM_SALTS)
    )
    rule_matches = (
        criteria.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
        )
        .join(salted_offers, ["region_key", "practice_key", "salt"])
        .filter(f"NOT ({RULE_VIOLATIONS['nursing_home_conflict']})")
    )
    tag_matches = filter_known_facilities(
        _explode_pairs(records.candidate_tags, "authorized_facilities"),
        records.facilities,
    )
    pairs = rule_matches.select(*PAIR_KEY).union(tag_matches).distinct()
    flagged_pairs = mark_previously_sent(
        pairs, _explode_pairs(records.tracking, "facility").distinct()
    )
    enriched_matches = flagged_pairs.withColumnRenamed("candidate_id", "id").join(
        records.candidates, "id"
    )
    return enriched_matches.select(
        "facility_id", *records.candidates.columns, "previously_sent"
    )


def _explode_pairs(df: DataFrame, facilities_column: str) -> DataFrame:
    exploded = df.withColumn("facility_id", F.explode(members(facilities_column)))
    return exploded.select("facility_id", F.explode("candidates").alias("candidate_id"))
