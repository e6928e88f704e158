-- uses: need_links
WITH ordered AS (
    SELECT *, unmet AND lag(unmet) OVER requests IS NOT TRUE AS opens, lead(requested_at) OVER requests AS next_at,
        row_number() OVER requests AS place
    FROM need_links
    WHERE requested_at IS NOT NULL AND facility_id IN (SELECT id FROM facilities)
    WINDOW requests AS (PARTITION BY facility_id ORDER BY requested_at, need_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY facility_id ORDER BY place) AS spell_no FROM ordered
)
SELECT facility_id, spell_no, min(requested_at) AS started_at, last(next_at ORDER BY place) AS ended_at,
    count(*) AS requests, date_diff('second', started_at, ended_at) AS duration_seconds
FROM numbered
WHERE unmet
GROUP BY facility_id, spell_no
