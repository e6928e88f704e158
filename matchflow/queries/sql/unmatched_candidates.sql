-- uses: match_pairs, demand_criteria, available_supply
WITH wanted AS (
    SELECT candidate_id
    FROM available_supply
    JOIN demand_criteria USING (region_key, practice_key)
    JOIN list_facilities_in_need USING (facility_id)
)
SELECT id AS candidate_id,
    CASE
        WHEN id NOT IN (SELECT id FROM label_uses WHERE role = 'candidate_region') THEN 'no_region'
        WHEN id NOT IN (SELECT id FROM label_uses WHERE role = 'candidate_practice') THEN 'no_practice'
        WHEN id NOT IN (SELECT candidate_id FROM wanted) THEN 'no_demand'
        ELSE 'nursing_homes_only'
    END AS reason,
    id IN (SELECT unnest(list_distinct(candidates)) FROM tracking) AS ever_sent,
    timezone('UTC', created_at) AS signed_up_at
FROM candidates
WHERE hired IS NULL AND unavailable IS NULL AND id NOT IN (SELECT candidate_id FROM match_pairs)
