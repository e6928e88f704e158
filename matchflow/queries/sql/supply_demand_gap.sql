-- uses: demand_criteria, list_facilities_in_need, available_supply
WITH asking AS (
    SELECT region_key, practice_key, count(*) AS facilities
    FROM demand_criteria JOIN list_facilities_in_need USING (facility_id)
    GROUP BY ALL
), offering AS (
    SELECT region_key, practice_key, count(*) AS people, count(*) FILTER (nursing_home_ok) AS willing
    FROM available_supply
    GROUP BY ALL
)
SELECT region_key, practice_key, coalesce(facilities, 0) AS facilities_asking,
    coalesce(people, 0) AS candidates_offering, coalesce(willing, 0) AS nursing_home_candidates,
    candidates_offering / facilities AS candidates_per_facility
FROM asking FULL JOIN offering USING (region_key, practice_key)
