-- uses: match_pairs
WITH RECURSIVE links AS (
    SELECT DISTINCT a.facility_id AS one, b.facility_id AS other
    FROM match_pairs a JOIN match_pairs b USING (candidate_id)
    WHERE a.by_rule AND b.by_rule
), reachable (facility_id, origin) AS (
    SELECT facility_id, facility_id FROM list_facilities_in_need
    UNION
    SELECT other, origin FROM reachable JOIN links ON one = facility_id WHERE origin < other
), members AS (
    SELECT facility_id, min(origin) AS market_id FROM reachable GROUP BY ALL
), markets AS (
    SELECT market_id, count(DISTINCT facility_id) AS market_facilities,
        count(DISTINCT candidate_id) FILTER (by_rule) AS market_candidates
    FROM members LEFT JOIN match_pairs USING (facility_id)
    GROUP BY ALL
)
SELECT facility_id, market_id, market_facilities, market_candidates FROM members JOIN markets USING (market_id)
