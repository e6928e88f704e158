-- uses: candidate_listings
WITH people AS (
    SELECT id, hired, unavailable, timezone('UTC', created_at) AS signed_up_at, min(sent_at) AS first_sent_at
    FROM candidates LEFT JOIN candidate_listings ON candidate_id = id AND sent_at >= timezone('UTC', created_at)
    GROUP BY ALL
)
SELECT date_trunc('week', signed_up_at)::DATE AS week_start, count(*) AS signed_up, count(first_sent_at) AS sent,
    count(p.hired) AS hired, count(first_sent_at) FILTER (p.hired IS NOT NULL) AS sent_and_hired,
    count(*) FILTER (p.hired IS NULL AND unavailable IS NULL) AS still_available,
    median((epoch_us(first_sent_at) - epoch_us(signed_up_at))::DOUBLE) / 3600000000 AS median_hours_to_send
FROM people p
GROUP BY week_start
