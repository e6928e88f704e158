-- uses: candidate_matches
SELECT facility_id,
    row_number() OVER (PARTITION BY facility_id ORDER BY previously_sent, offered_to, candidate_id)::INTEGER AS place,
    candidate_id, previously_sent, offered_to
FROM (SELECT *, count(*) OVER (PARTITION BY candidate_id) AS offered_to FROM candidate_matches)
QUALIFY place <= 10
