-- uses: candidate_listings
SELECT candidate_id, count(*) AS estimated_mailings, (SELECT count(DISTINCT id) FROM tracking) AS total_mailings
FROM candidate_listings
GROUP BY candidate_id
HAVING count(*) * 200 >= (SELECT count(DISTINCT id) FROM tracking)
