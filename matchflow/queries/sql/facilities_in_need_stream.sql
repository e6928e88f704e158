-- uses: latest_need
SELECT facility_id, need_id, requested_at, needs_met IS NULL OR needs_met = 'No' AS in_need
FROM latest_need
WHERE facility_id IN (SELECT id FROM facilities)
