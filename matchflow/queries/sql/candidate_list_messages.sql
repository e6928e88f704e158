-- uses: report_manifest, message_parts
SELECT facility_id, address AS to_email, from_email, setting['candidates_template_id'] AS template_id, group_id,
    contact_name, facility_name, date_text, feedback_form_url,
    if(row_count = 1, 'is 1 candidate', 'are ' || row_count || ' candidates') AS candidate_count_string,
    '/reports/' || replace(url_encode(object_key), '%2F', '/') || '?run=20210427T030000Z' AS download_url
FROM report_manifest JOIN message_parts USING (facility_id)
