-- uses: mailing_plan
WITH considered AS (
    SELECT 'candidate_lists' AS job, facility_id, reason FROM mailing_plan
    UNION ALL
    SELECT 'needs_requests', facility_id, fault FROM facility_contacts WHERE approved
)
SELECT job, facility_id,
    CASE WHEN reason IS NULL THEN 'handled' WHEN reason = 'no_email' THEN 'skipped' ELSE 'rejected' END AS status,
    reason, facility_name, contact_email
FROM considered JOIN facility_contacts USING (facility_id)
