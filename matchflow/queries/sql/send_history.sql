-- uses: mailing_links
SELECT facility_id, candidate_id, count(*) AS times_sent,
    min(created_at) AS first_sent_at, max(created_at) AS last_sent_at
FROM (SELECT *, unnest(listed) AS candidate_id FROM mailing_links)
WHERE facility_id IN (SELECT id FROM facilities)
GROUP BY ALL
