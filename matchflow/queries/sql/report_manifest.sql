-- uses: mailing_plan
SELECT facility_id,
    translate(
        regexp_replace(facility_name, '^[\s\x0b\x1c-\x1f\x85\pZ]+|[\s\x0b\x1c-\x1f\x85\pZ]+$', '', 'g'), '/\', '__'
    ) || ' - 2021-04-26.csv' AS file_name,
    'out/candidates/2021/04/26/' || facility_id || '/' || file_name AS object_key,
    'text/csv' AS content_type, match_count AS row_count, TIMESTAMP '2021-04-27 15:00:00' AS expires_at
FROM mailing_plan JOIN facility_contacts USING (facility_id)
WHERE action = 'candidate_list'
