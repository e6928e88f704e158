-- uses: match_counts, facility_contacts
SELECT facility_id,
    CASE
        WHEN fault = 'no_email' THEN 'skipped'
        WHEN fault = 'no_facility_name' THEN 'rejected'
        WHEN match_count = 0 AND flag_before THEN 'suppressed'
        WHEN fault = 'no_contact_name' THEN 'rejected'
        WHEN match_count > 0 THEN 'candidate_list'
        ELSE 'no_candidates'
    END AS action,
    CASE WHEN action IN ('skipped', 'rejected') THEN fault END AS reason,
    match_count, flag_before,
    if(reason IS NULL, action <> 'candidate_list', flag_before) AS flag_after
FROM match_counts JOIN facility_contacts USING (facility_id)
