-- uses: latest_need
SELECT facility_id, facility_name, need_id
FROM facilities JOIN latest_need ON facility_id = id
WHERE needs_met IS NULL OR needs_met = 'No'
