-- What the default run would put in any message to each facility.
-- uses: facility_contacts, settings_lookup
SELECT *, setting['send_email_from'] AS from_email, setting['unsubscribe_group_id']::BIGINT AS group_id,
    'April 26, 2021' AS date_text,
    setting['needs_form_url'] || '?prefill_Facility=' || facility_id AS needs_form_url,
    setting['feedback_form_url'] || '?prefill_Facility=' || facility_id AS feedback_form_url
FROM facility_contacts, (SELECT map_from_entries(list((setting_key, setting_value))) AS setting FROM settings_lookup)
