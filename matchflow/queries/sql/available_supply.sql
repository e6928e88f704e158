-- uses: label_uses
SELECT DISTINCT c.id AS candidate_id, r.key AS region_key, p.key AS practice_key,
    retirement_home_availability IS NOT DISTINCT FROM 'Yes' AS nursing_home_ok
FROM candidates c
JOIN label_uses r ON r.role = 'candidate_region' AND r.id = c.id
JOIN label_uses p ON p.role = 'candidate_practice' AND p.id = c.id
WHERE hired IS NULL AND unavailable IS NULL
