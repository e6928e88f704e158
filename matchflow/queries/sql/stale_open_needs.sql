-- uses: list_facilities_in_need, mailing_links
WITH late_sendings AS (
    SELECT facility_id, need_id, timezone('UTC', n.created_at) AS entered_at, tracking_id, m.created_at AS sent_at,
        unnest(listed) AS candidate_id
    FROM list_facilities_in_need JOIN needs n ON n.id = need_id JOIN mailing_links m USING (facility_id)
    WHERE sent_at > entered_at + INTERVAL 7 DAY
)
SELECT facility_id, need_id, entered_at, count(DISTINCT tracking_id) AS stale_mailings,
    count(DISTINCT candidate_id) AS candidates_disclosed, max(sent_at) AS last_sent_at
FROM late_sendings
GROUP BY ALL
