-- uses: generate_candidate_sheets
WITH cells AS (
    SELECT facility_id, unnest(range(1, 30))::INTEGER AS column_no,
        unnest(json_keys(line)[3:]) AS column_name, unnest((line ->> '$.*')[3:]) AS cell,
        unnest([
            4, 15, 12, 13, 22, 25, 21, 16, 14, 14, 20, 14, 23, 16, 20, 14, 24, 40, 46, 33, 26, 35, 19, 8, 14, 4, 8, 5,
            20
        ]) AS label_length
    FROM (SELECT facility_id, to_json(s) AS line FROM generate_candidate_sheets s)
)
SELECT facility_id, column_no, column_name, max(greatest(length(cell), label_length))::INTEGER AS width
FROM cells
GROUP BY ALL
