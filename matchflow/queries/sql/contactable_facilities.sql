-- uses: facility_contacts
SELECT facility_id, address, approved IS TRUE AS approved, count(*) OVER same_inbox AS facilities_at_address
FROM facility_contacts
WHERE contact_email <> ''
WINDOW same_inbox AS (PARTITION BY address)
