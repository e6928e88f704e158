-- Every record of every readable page, and every unreadable page, with the reason if it is unusable.
WITH pages AS (
    SELECT DISTINCT *,
        CASE
            WHEN body IS NULL THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'bad_json'
            WHEN json_type(body) <> 'OBJECT' THEN 'bad_json'
            WHEN json_type(body, '$.records') IS DISTINCT FROM 'ARRAY' THEN 'no_records'
        END AS reason
    FROM record_pages
), lists AS (
    SELECT *, json_extract(CASE WHEN reason IS NULL THEN body END, '$.records[*]') AS records FROM pages
), records AS (
    SELECT *, generate_subscripts(records, 1) - 1 AS record_pos, unnest(records) AS record FROM lists
)
SELECT page_no, record_pos::INTEGER AS record_pos, source_table, timezone('UTC', fetched_at) AS fetched_at, record,
    CASE
        WHEN json_type(record, '$.id') IS DISTINCT FROM 'VARCHAR' OR (record ->> '$.id') = '' THEN 'no_id'
        WHEN json_type(record, '$.fields') IS DISTINCT FROM 'OBJECT' THEN 'no_fields'
    END AS reason
FROM records
UNION ALL
SELECT page_no, -1, source_table, timezone('UTC', fetched_at), NULL, reason FROM pages WHERE reason IS NOT NULL
