-- uses: need_links
WITH gaps AS (
    SELECT *, created_at > lag(created_at) OVER arrivals + INTERVAL 30 MINUTE AS opens
    FROM need_links
    WINDOW arrivals AS (PARTITION BY facility_id ORDER BY created_at, need_id)
), bursts AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY facility_id ORDER BY created_at) AS burst FROM gaps
)
SELECT facility_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS submissions,
    count(*) FILTER (unmet) AS unmet_submissions
FROM bursts
GROUP BY facility_id, burst
HAVING submissions > 1
