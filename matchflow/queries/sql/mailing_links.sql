-- One row per distinct mailing and facility id that it lists.
SELECT unnest(list_distinct(facility)) AS facility_id, id AS tracking_id, mailing_type, email_address, candidate_count,
    coalesce(list_distinct(candidates), []) AS listed, timezone('UTC', created_at) AS created_at
FROM (SELECT DISTINCT * FROM tracking)
