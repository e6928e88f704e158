-- uses: regional_pairs
SELECT facility_id, candidate_id, first_slot FROM regional_pairs WHERE first_slot IS NOT NULL AND available AND allowed
