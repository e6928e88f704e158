-- uses: mailing_plan, message_parts
SELECT facility_id, contact_email AS to_email, from_email, setting['no_candidates_template_id'] AS template_id,
    group_id, contact_name, date_text, feedback_form_url
FROM mailing_plan JOIN message_parts USING (facility_id)
WHERE action = 'no_candidates'
