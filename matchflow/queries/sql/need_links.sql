-- One row per need and facility id that it lists, with its request time as a UTC timestamp.
WITH parts AS (
    SELECT *, regexp_extract(
        time_requested,
        '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.\d+)?)?(?:Z|([+-])(\d\d):(\d\d))?)?$',
        ['day', 'h', 'm', 's', 'sign', 'zone_h', 'zone_m']
    ) AS t
    FROM needs
)
SELECT unnest(list_distinct(facility)) AS facility_id, id AS need_id,
    CASE WHEN t.day >= '0001' AND greatest(t.h, t.zone_h) < '24' AND greatest(t.m, t.s, t.zone_m) < '60' THEN
        try_cast(t.day AS DATE) + to_seconds(
            ('0' || t.h)::INTEGER * 3600 + ('0' || t.m)::INTEGER * 60 + ('0' || t.s)::INTEGER
            - (t.sign || '1')::INTEGER * (('0' || t.zone_h)::INTEGER * 3600 + ('0' || t.zone_m)::INTEGER * 60)
        )
    END AS requested_at,
    needs_met, practice_area_1, practice_area_2, practice_area_3,
    needs_met IS NULL OR needs_met = 'No' AS unmet,
    timezone('UTC', created_at) AS created_at
FROM parts
