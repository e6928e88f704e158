-- uses: need_links
SELECT * EXCLUDE (unmet, created_at)
FROM need_links
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY requested_at DESC NULLS LAST, need_id DESC) = 1
