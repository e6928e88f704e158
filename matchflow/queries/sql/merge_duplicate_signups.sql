-- uses: duplicate_signups
WITH tagged AS (
    SELECT person_id, count(DISTINCT id) AS tags
    FROM (SELECT id, unnest(candidates) AS candidate_id FROM candidate_tags) JOIN duplicate_signups USING (candidate_id)
    GROUP BY ALL
), mailed AS (
    SELECT person_id, count(DISTINCT id) AS mailings, min(timezone('UTC', created_at)) AS first_sent_at,
        len(list_distinct(flatten(list(coalesce(facility, []))))) AS facilities_told
    FROM (SELECT id, facility, created_at, unnest(candidates) AS candidate_id FROM tracking)
    JOIN duplicate_signups USING (candidate_id)
    GROUP BY ALL
)
SELECT candidate_id, group_size - 1 AS records_removed, hired IS NULL AND unavailable IS NULL AS available,
    coalesce(tags, 0) AS tags, coalesce(mailings, 0) AS mailings, coalesce(facilities_told, 0) AS facilities_told,
    first_sent_at
FROM duplicate_signups
JOIN candidates ON id = candidate_id
LEFT JOIN tagged USING (person_id)
LEFT JOIN mailed USING (person_id)
WHERE is_newest
