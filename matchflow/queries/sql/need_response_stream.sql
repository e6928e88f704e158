-- uses: need_links, mailing_links
SELECT need_id, n.facility_id, first(tracking_id ORDER BY m.created_at, tracking_id) AS tracking_id,
    min(epoch_us(m.created_at) - epoch_us(n.created_at)) // 1000000 AS wait_seconds
FROM need_links n
LEFT JOIN mailing_links m
    ON m.facility_id = n.facility_id AND len(listed) > 0
    AND m.created_at BETWEEN n.created_at AND n.created_at + INTERVAL 72 HOUR
WHERE unmet
GROUP BY need_id, n.facility_id
