-- uses: send_history
WITH sets AS (SELECT facility_id, candidate_id, count(*) OVER (PARTITION BY facility_id) AS size FROM send_history)
SELECT a.facility_id AS facility_a, b.facility_id AS facility_b, count(*) AS shared_candidates,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets a JOIN sets b ON a.candidate_id = b.candidate_id AND a.facility_id < b.facility_id
GROUP BY a.facility_id, b.facility_id, a.size, b.size
HAVING shared_candidates >= 10 AND similarity >= 0.3
