-- uses: match_pairs
WITH keys AS (SELECT role, id, list(key) AS labels FROM label_uses GROUP BY ALL)
SELECT m.facility_id, m.candidate_id, hired IS NOT NULL AS is_hired, unavailable IS NOT NULL AS is_unavailable,
    r.facility_id IS NULL AS wrong_region,
    n.practice_area_1 IS NULL OR list_has_any(asked.labels, offered.labels) IS NOT TRUE AS wrong_practice,
    facility_type IS NOT DISTINCT FROM ['Nursing Home'] AND retirement_home_availability IS DISTINCT FROM 'Yes'
        AS nursing_home_conflict
FROM match_pairs m
JOIN latest_need n ON n.facility_id = m.facility_id
JOIN facilities f ON f.id = m.facility_id
JOIN candidates c ON c.id = m.candidate_id
LEFT JOIN keys asked ON asked.role = 'need_practice' AND asked.id = n.need_id
LEFT JOIN keys offered ON offered.role = 'candidate_practice' AND offered.id = c.id
LEFT JOIN regional_pairs r ON r.facility_id = m.facility_id AND r.candidate_id = m.candidate_id
WHERE NOT m.by_rule
