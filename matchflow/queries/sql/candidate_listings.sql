-- One row per distinct mailing and candidate id that it lists.
SELECT unnest(list_distinct(candidates)) AS candidate_id, id AS tracking_id, facility, email_address,
    timezone('UTC', created_at) AS sent_at
FROM (SELECT DISTINCT * FROM tracking)
