WITH to_facilities AS (
    SELECT 'needs.facility' AS link_column, unnest(facility) AS missing_id, id, created_at FROM needs
    UNION ALL
    SELECT 'candidate_tags.authorized_facilities', unnest(authorized_facilities), id, created_at FROM candidate_tags
    UNION ALL
    SELECT 'tracking.facility', unnest(facility), id, created_at FROM tracking
), to_candidates AS (
    SELECT 'candidate_tags.candidates', unnest(candidates) AS missing_id, id, created_at FROM candidate_tags
    UNION ALL
    SELECT 'tracking.candidates', unnest(candidates), id, created_at FROM tracking
), dangling AS (
    SELECT * FROM to_facilities WHERE missing_id NOT IN (SELECT id FROM facilities)
    UNION ALL
    SELECT * FROM to_candidates WHERE missing_id NOT IN (SELECT id FROM candidates)
)
SELECT link_column, missing_id, count(DISTINCT id) AS referrers, min(id) AS first_referrer_id,
    timezone('UTC', max(created_at)) AS last_referred_at
FROM dangling
WHERE missing_id IS NOT NULL
GROUP BY ALL
