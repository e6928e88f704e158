-- Every non-null region or practice label of every record, with its place in the list and its match key.
WITH lists AS (
    SELECT 'facility_region' AS role, id, region AS labels FROM facilities
    UNION ALL SELECT 'need_practice', id, [practice_area_1, practice_area_2, practice_area_3] FROM needs
    UNION ALL SELECT 'candidate_region', id, regional_availability FROM candidates
    UNION ALL SELECT 'candidate_practice', id, high_priority_health_care_practice FROM candidates
    UNION ALL SELECT 'additional_practice', id, additional_practice_areas FROM candidates
)
SELECT *, translate(trim(label, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
FROM (SELECT role, id, generate_subscripts(labels, 1) AS slot, unnest(labels) AS label FROM lists)
WHERE label IS NOT NULL
