-- uses: message_parts
SELECT f.facility_id,
    CASE WHEN f.fault IS NULL THEN 'sent' WHEN f.fault = 'no_email' THEN 'skipped' ELSE 'rejected' END AS status,
    m.address AS to_email, from_email, setting['needs_template_id'] AS template_id, group_id,
    m.contact_name, m.facility_name, date_text, needs_form_url, feedback_form_url
FROM facility_contacts f LEFT JOIN message_parts m ON m.facility_id = f.facility_id AND m.fault IS NULL
WHERE f.approved
