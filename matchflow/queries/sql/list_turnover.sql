-- uses: mailing_links
WITH lists AS (
    SELECT *, lag(tracking_id) OVER mailings AS previous_tracking_id,
        coalesce(lag(listed) OVER mailings, []) AS previous, row_number() OVER mailings AS mailing_no
    FROM mailing_links
    WHERE mailing_type = 'Candidate List'
    WINDOW mailings AS (PARTITION BY facility_id ORDER BY created_at, tracking_id)
), debuts AS (
    SELECT facility_id, candidate_id, min(mailing_no) AS mailing_no
    FROM (SELECT facility_id, mailing_no, unnest(listed) AS candidate_id FROM lists)
    GROUP BY ALL
)
SELECT facility_id, tracking_id, previous_tracking_id, len(list_intersect(listed, previous)) AS kept,
    len(listed) - kept AS added, len(previous) - kept AS dropped,
    (SELECT count(*) FROM debuts d WHERE d.facility_id = l.facility_id AND d.mailing_no = l.mailing_no) AS first_time
FROM lists l
