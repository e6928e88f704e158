-- uses: notify_once
SELECT facility_id, count(*) AS runs, count(*) FILTER (action = 'no_candidates') AS notices,
    count(*) FILTER (action = 'suppressed') AS silenced, arg_max(tracking_id, run_no) AS last_tracking_id,
    arg_max(action, run_no) <> 'candidate_list' AS flag_after
FROM notify_once
GROUP BY ALL
