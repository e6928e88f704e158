-- uses: mailing_links, facility_contacts
WITH moved AS (
    SELECT tracking_id
    FROM mailing_links JOIN facility_contacts USING (facility_id)
    WHERE email_address <> '' AND email_address <> address
), measured AS (
    SELECT id, email_address, candidate_count, created_at, count(*) AS copies,
        coalesce(list_unique(facility), 0) AS facility_ids, coalesce(list_unique(candidates), 0) AS candidate_ids,
        coalesce(list_count(candidates), 0) AS listed
    FROM tracking
    GROUP BY ALL
), checked AS (
    SELECT id AS tracking_id, unnest([
        CASE WHEN copies > 1 THEN 'repeated_row' END,
        CASE WHEN facility_ids = 0 THEN 'no_facility' WHEN facility_ids > 1 THEN 'several_facilities' END,
        CASE WHEN candidate_count IS NULL THEN 'no_count' WHEN candidate_count <> listed THEN 'count_mismatch' END,
        CASE WHEN candidate_ids < listed THEN 'repeated_candidate' END,
        CASE WHEN coalesce(email_address, '') = '' THEN 'no_address' END,
        CASE WHEN id IN (SELECT tracking_id FROM moved) THEN 'address_changed' END
    ]) AS fault, timezone('UTC', created_at) AS created_at
    FROM measured
)
SELECT * FROM checked WHERE fault IS NOT NULL
