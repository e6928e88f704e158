-- uses: list_facilities_in_need, rule_matches, send_history
SELECT facility_id, candidate_id, need_id, timezone('UTC', created_at) AS signed_up_at
FROM rule_matches
JOIN list_facilities_in_need USING (facility_id)
JOIN candidates ON id = candidate_id
ANTI JOIN send_history USING (facility_id, candidate_id)
