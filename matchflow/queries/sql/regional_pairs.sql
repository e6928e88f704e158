-- Every facility and every candidate who shares a region with it, with what the other rules say.
-- uses: latest_need, label_uses
WITH pairs AS (
    SELECT DISTINCT f.id AS facility_id, c.id AS candidate_id
    FROM label_uses f JOIN label_uses c USING (key)
    WHERE f.role = 'facility_region' AND c.role = 'candidate_region'
), asked AS (
    SELECT facility_id, list({'slot': slot::INTEGER, 'key': key}) AS areas
    FROM latest_need JOIN label_uses ON role = 'need_practice' AND id = need_id
    WHERE practice_area_1 IS NOT NULL
    GROUP BY ALL
), offered AS (
    SELECT id AS candidate_id, list(key) FILTER (role = 'candidate_practice') AS main,
        list(key) FILTER (role = 'additional_practice') AS additional
    FROM label_uses
    GROUP BY ALL
)
SELECT facility_id, candidate_id,
    list_min([area.slot FOR area IN areas IF list_contains(main, area.key)]) AS first_slot,
    list_min([area.slot FOR area IN areas IF list_contains(additional, area.key)]) AS additional_slot,
    retirement_home_availability AS answer,
    hired IS NULL AND unavailable IS NULL AS available,
    facility_type IS DISTINCT FROM ['Nursing Home'] OR answer IS NOT DISTINCT FROM 'Yes' AS allowed
FROM pairs
LEFT JOIN asked USING (facility_id)
LEFT JOIN offered USING (candidate_id)
JOIN facilities f ON f.id = facility_id
JOIN candidates c ON c.id = candidate_id
