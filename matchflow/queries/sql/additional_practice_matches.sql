-- uses: match_pairs
SELECT facility_id, candidate_id, additional_slot AS first_slot,
    facility_id NOT IN (SELECT facility_id FROM match_pairs) AS facility_had_none
FROM regional_pairs
SEMI JOIN list_facilities_in_need USING (facility_id)
ANTI JOIN match_pairs USING (facility_id, candidate_id)
WHERE additional_slot IS NOT NULL AND available AND allowed
