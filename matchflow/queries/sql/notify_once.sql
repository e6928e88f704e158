-- uses: mailing_links
SELECT facility_id, tracking_id, row_number() OVER runs AS run_no,
    CASE
        WHEN candidate_count > 0 THEN 'candidate_list'
        WHEN lag(candidate_count) OVER runs <= 0 THEN 'suppressed'
        ELSE 'no_candidates'
    END AS action
FROM mailing_links
WHERE mailing_type = 'Candidate List' AND candidate_count IS NOT NULL
WINDOW runs AS (PARTITION BY facility_id ORDER BY created_at, tracking_id)
