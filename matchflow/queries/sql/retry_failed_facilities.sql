-- uses: mailing_with_failures, send_candidate_lists, candidate_list_messages, no_candidate_messages
WITH due AS (
    SELECT facility_id, to_email FROM candidate_list_messages
    UNION ALL
    SELECT facility_id, to_email FROM no_candidate_messages
)
SELECT facility_id, failed_step AS first_failed_step,
    CASE
        WHEN NOT regexp_full_match(to_email, '[!-~]*@[!-~]*') THEN 3
        WHEN failed_step = 'report' THEN 2
        ELSE 1
    END::BIGINT AS attempts,
    undisturbed.action,
    if(undisturbed.action IN ('skipped', 'rejected'), undisturbed.action, 'handled') AS status,
    match_count, new_count, undisturbed.flag_after,
    (to_email IS NOT NULL)::BIGINT AS messages,
    (tracked_email IS NOT NULL)::BIGINT AS tracking_rows
FROM send_candidate_lists AS undisturbed
JOIN mailing_with_failures USING (facility_id)
LEFT JOIN due USING (facility_id)
