-- uses: need_links, mailing_links
WITH moments AS (
    SELECT facility_id, requested_at, max(need_id) AS need_id, arg_max(unmet, need_id) AS unmet
    FROM need_links
    WHERE requested_at IS NOT NULL
    GROUP BY ALL
)
SELECT tracking_id, m.facility_id, need_id, (epoch_us(created_at) - epoch_us(requested_at)) // 1000000 AS age_seconds,
    unmet
FROM mailing_links m ASOF LEFT JOIN moments n ON n.facility_id = m.facility_id AND m.created_at >= n.requested_at
