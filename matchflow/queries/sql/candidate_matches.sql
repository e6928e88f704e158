-- uses: match_pairs, send_history
SELECT facility_id, candidate_id, facility_name, name, if(times_sent IS NULL, 'No', 'Yes') AS previously_sent
FROM match_pairs
LEFT JOIN send_history USING (facility_id, candidate_id)
JOIN facilities f ON f.id = facility_id
JOIN candidates c ON c.id = candidate_id
