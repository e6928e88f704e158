-- uses: latest_need, label_uses
SELECT DISTINCT facility_id, r.key AS region_key, p.key AS practice_key, need_id
FROM latest_need
JOIN label_uses r ON r.role = 'facility_region' AND r.id = facility_id
JOIN label_uses p ON p.role = 'need_practice' AND p.id = need_id
WHERE practice_area_1 IS NOT NULL
