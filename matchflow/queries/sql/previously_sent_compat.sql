-- uses: candidate_matches
SELECT * REPLACE ('Yes' AS previously_sent) FROM candidate_matches
