-- Every facility's links and matches, whether or not it is in need.
-- uses: rule_matches, tagged_matches, send_history
SELECT f.id AS facility_id, facility_name,
    (SELECT count(DISTINCT id) FROM needs WHERE list_contains(facility, f.id)) AS requests,
    (SELECT count(DISTINCT id) FROM candidate_tags WHERE list_contains(authorized_facilities, f.id)) AS tags,
    (SELECT count(DISTINCT id) FROM tracking WHERE list_contains(facility, f.id)) AS mailings,
    count(candidate_id) AS match_count, count(candidate_id) FILTER (times_sent IS NULL) AS new_count,
    coalesce(string_agg(candidate_id, ',' ORDER BY candidate_id), '') AS candidate_ids
FROM facilities f LEFT JOIN (
    SELECT * FROM rule_matches
    FULL JOIN tagged_matches USING (facility_id, candidate_id)
    LEFT JOIN send_history USING (facility_id, candidate_id)
) m ON m.facility_id = f.id
GROUP BY f.id, facility_name
