-- uses: mailing_plan, candidate_matches
SELECT facility_id, action, match_count,
    (SELECT count(*) FROM candidate_matches m WHERE m.facility_id = p.facility_id AND previously_sent = 'No')
        AS new_count,
    CASE WHEN reason IS NULL THEN address END AS tracked_email, flag_after
FROM mailing_plan p JOIN facility_contacts USING (facility_id)
