-- Every UTC date from the first request's creation to the last one's.
SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
FROM (SELECT timezone('UTC', created_at)::DATE AS day FROM needs)
