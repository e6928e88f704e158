-- The facilities with their address as messages use it, and the first fault in their contact details.
SELECT id AS facility_id, facility_name, contact_name, contact_email, approved,
    suppress_no_candidates_email AS flag_before, timezone('UTC', created_at) AS created_at,
    regexp_replace(lower(contact_email), '^[\s\x0b\x1c-\x1f\x85\pZ]+|[\s\x0b\x1c-\x1f\x85\pZ]+$', '', 'g') AS address,
    CASE
        WHEN coalesce(contact_email, '') = '' THEN 'no_email'
        WHEN facility_name IS NULL THEN 'no_facility_name'
        WHEN contact_name IS NULL THEN 'no_contact_name'
    END AS fault
FROM facilities
