-- uses: page_contents
SELECT page_no, record_pos, source_table, record ->> '$.id' AS id,
    try_cast(record ->> '$.createdTime' AS TIMESTAMP) AS created_at,
    len(list_distinct(json_keys(record, '$.fields')))::INTEGER AS raw_field_count
FROM page_contents
WHERE reason IS NULL
