-- uses: list_facilities_in_need, regional_pairs
SELECT n.facility_id, count(candidate_id) AS fitting,
    count(*) FILTER (answer = 'Yes') AS willing,
    count(*) FILTER (answer = 'No') AS declined,
    count(candidate_id) FILTER (answer IS NULL) AS unanswered,
    count(*) FILTER (answer NOT IN ('Yes', 'No')) AS unclear
FROM list_facilities_in_need n
JOIN facilities f ON f.id = n.facility_id AND f.facility_type = ['Nursing Home']
LEFT JOIN regional_pairs p ON p.facility_id = n.facility_id AND available AND first_slot IS NOT NULL
GROUP BY ALL
