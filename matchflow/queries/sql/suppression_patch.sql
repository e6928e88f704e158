WITH winners AS (SELECT facility_id, max(seq) AS seq, arg_max(suppress, seq) AS suppress FROM flag_updates GROUP BY ALL)
SELECT f.id AS facility_id, coalesce(suppress, f.suppress_no_candidates_email) AS suppress_no_candidates_email,
    seq AS applied_seq, seq IS NOT NULL AND suppress IS DISTINCT FROM f.suppress_no_candidates_email AS changed,
    facility_name, contact_email, approved
FROM facilities f LEFT JOIN winners w ON w.facility_id = f.id
