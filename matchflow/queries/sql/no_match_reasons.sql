-- uses: match_pairs
WITH counted AS (
    SELECT facility_id, count(candidate_id) AS in_region, count(first_slot) AS in_practice,
        count(first_slot) FILTER (available) AS still_available
    FROM list_facilities_in_need LEFT JOIN regional_pairs USING (facility_id)
    WHERE facility_id NOT IN (SELECT facility_id FROM match_pairs)
    GROUP BY ALL
)
SELECT facility_id,
    CASE
        WHEN practice_area_1 IS NULL THEN 'no_practice'
        WHEN facility_id NOT IN (SELECT id FROM label_uses WHERE role = 'facility_region') THEN 'no_region'
        WHEN in_region = 0 THEN 'nobody_in_region'
        WHEN in_practice = 0 THEN 'nobody_in_practice'
        WHEN still_available = 0 THEN 'all_taken'
        ELSE 'nursing_home_rule'
    END AS reason,
    in_region, in_practice, still_available
FROM counted JOIN latest_need USING (facility_id)
