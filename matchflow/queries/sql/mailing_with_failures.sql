-- uses: mailing_plan, report_manifest, candidate_list_messages, no_candidate_messages
WITH messages AS (
    SELECT facility_id, to_email FROM candidate_list_messages
    UNION ALL
    SELECT facility_id, to_email FROM no_candidate_messages
)
SELECT facility_id, action,
    CASE
        WHEN regexp_matches(file_name, '[^\x00-\x7F]') THEN 'report'
        WHEN NOT regexp_full_match(to_email, '[!-~]*@[!-~]*') THEN 'message'
    END AS failed_step,
    if(failed_step = 'report', 0, coalesce(row_count, 0)) AS report_rows,
    (to_email IS NOT NULL AND failed_step IS NULL)::BIGINT AS messages,
    (reason IS NULL AND (action <> 'candidate_list' OR failed_step IS NULL))::BIGINT AS tracking_rows,
    flag_after
FROM mailing_plan LEFT JOIN report_manifest USING (facility_id) LEFT JOIN messages USING (facility_id)
