-- uses: send_candidate_lists
SELECT 1 AS run_no, * FROM send_candidate_lists
UNION ALL
SELECT 2, * REPLACE (
    if(action = 'no_candidates', 'suppressed', action) AS action,
    if(action = 'candidate_list', 0, new_count) AS new_count
)
FROM send_candidate_lists
