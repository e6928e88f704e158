-- uses: send_candidate_lists
SELECT facility_id, action, (action = 'candidate_list')::BIGINT AS reports,
    (action IN ('candidate_list', 'no_candidates'))::BIGINT AS messages,
    (action NOT IN ('skipped', 'rejected'))::BIGINT AS tracking_rows,
    reports * new_count AS new_in_report, flag_after
FROM send_candidate_lists
