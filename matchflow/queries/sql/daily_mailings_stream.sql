WITH mailed AS (
    SELECT DISTINCT id, timezone('America/Chicago', created_at)::DATE AS local_date,
        coalesce(list_count(candidates), 0) AS listed
    FROM tracking
)
SELECT local_date, strftime(local_date, '%Y/%m/%d') AS folder_date, strftime(local_date, '%B %-d, %Y') AS date_text,
    count(*) AS mailings, sum(listed)::BIGINT AS candidates_listed, count(*) FILTER (listed = 0) AS empty_mailings
FROM mailed
GROUP BY local_date
