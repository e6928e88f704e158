-- uses: request_days, need_links, label_uses
WITH current_needs AS (
    SELECT day, facility_id, need_id, unmet, practice_area_1
    FROM request_days JOIN need_links ON created_at::DATE <= day
    WHERE facility_id IN (SELECT id FROM facilities)
    QUALIFY row_number() OVER (PARTITION BY day, facility_id ORDER BY requested_at DESC NULLS LAST, need_id DESC) = 1
)
SELECT day AS demand_date, key AS practice_key, count(DISTINCT facility_id) AS open_facilities
FROM current_needs JOIN label_uses ON role = 'need_practice' AND id = need_id
WHERE unmet AND practice_area_1 IS NOT NULL
GROUP BY ALL
