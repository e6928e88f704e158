-- uses: mailing_plan, send_needs_requests
SELECT 'candidate_lists' AS job, facility_id, action AS planned,
    if(action = 'candidate_list', match_count, 0) AS report_rows, flag_before AS flag_after
FROM mailing_plan
UNION ALL
SELECT 'needs_requests', facility_id, status, 0, flag_before
FROM send_needs_requests JOIN facility_contacts USING (facility_id)
