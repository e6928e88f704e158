-- uses: candidate_matches
SELECT facility_id, row_number() OVER (PARTITION BY facility_id ORDER BY previously_sent, candidate_id) AS row_no,
    coalesce(zip_code, '') AS cell_1, coalesce(c.name, '') AS cell_2, previously_sent AS cell_3,
    coalesce(array_to_string(certifications, ', '), '') AS cell_4, '' AS cell_5, coalesce(hired, '') AS cell_6
FROM candidate_matches JOIN candidates c ON c.id = candidate_id
UNION ALL
SELECT DISTINCT facility_id, 0, 'Zip No.', 'Name, in full', 'Seen "before"?', 'Formación', 'Languages', 'Hired'
FROM candidate_matches
