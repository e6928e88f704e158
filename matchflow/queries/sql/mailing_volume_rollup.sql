-- uses: mailing_links, label_uses
WITH pairs AS (
    SELECT coalesce(r.key, '(none)') AS area, strftime(date_trunc('week', created_at), '%Y-%m-%d') AS week,
        tracking_id, facility_id, unnest(list_append(listed, NULL)) AS candidate_id
    FROM mailing_links LEFT JOIN label_uses r ON r.role = 'facility_region' AND r.id = facility_id
    WHERE facility_id IN (SELECT id FROM facilities)
)
SELECT ['region_week', 'region', 'week', 'total'][grouping(area, week) + 1] AS grouping_level,
    coalesce(area, '(all)') AS region_key, coalesce(week, '(all)') AS week_start,
    count(DISTINCT tracking_id) AS mailings, count(DISTINCT facility_id) AS facilities_served,
    count(DISTINCT candidate_id) AS candidates_reached
FROM pairs
GROUP BY CUBE (area, week)
HAVING mailings > 0
