-- uses: mailing_plan
SELECT facility_id, 'Candidate List' AS mailing_type, address AS email_address, candidate_ids,
    match_count AS candidate_count, TIMESTAMP '2021-04-27 03:00:00' AS created_at,
    'run-20210427T030000Z-' || facility_id AS tracking_id
FROM mailing_plan JOIN facility_contacts USING (facility_id) JOIN match_counts USING (facility_id, match_count)
WHERE reason IS NULL
