WITH entered AS (
    SELECT regexp_replace(lower(setting_key), '^[\s\x0b\x1c-\x1f\x85\pZ]+|[\s\x0b\x1c-\x1f\x85\pZ]+$', '', 'g') AS key,
        arg_max(regexp_replace(setting_value, '^[\s\x0b\x1c-\x1f\x85\pZ]+|[\s\x0b\x1c-\x1f\x85\pZ]+$', '', 'g'), seq)
            AS value
    FROM app_settings
    WHERE setting_key IS NOT NULL AND setting_value IS NOT NULL
    GROUP BY ALL
), needed AS (
    SELECT true AS required, unnest([
        'needs_form_url', 'feedback_form_url', 'candidates_template_id', 'no_candidates_template_id',
        'needs_template_id', 'send_email_from', 'unsubscribe_group_id'
    ]) AS key
)
SELECT key AS setting_key, value AS setting_value, coalesce(required, false) AS required
FROM entered FULL JOIN needed USING (key)
