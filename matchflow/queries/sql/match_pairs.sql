-- The rule and tag matches of the facilities in need.
-- uses: list_facilities_in_need, rule_matches, tagged_matches
SELECT facility_id, candidate_id, first_slot IS NOT NULL AS by_rule, tag_count IS NOT NULL AS by_tag
FROM rule_matches FULL JOIN tagged_matches USING (facility_id, candidate_id)
WHERE facility_id IN (SELECT facility_id FROM list_facilities_in_need)
