-- The winning field of each normalised name in each usable record.
-- uses: page_contents
SELECT page_no, record_pos, source_table, fetched_at, record ->> '$.id' AS id, field.key AS raw_name, field.value,
    array_to_string(regexp_extract_all(lower(field.key), '[^\s\x0b\x1c-\x1f\x85\pZ]+'), '_') AS field_name,
    CASE field.type
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'list'
        WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS json_kind,
    CASE WHEN json_kind = 'list' THEN field.value ->> '$[*]' WHEN json_kind <> 'null' THEN [field.value ->> '$'] END
        AS elements,
    CASE WHEN json_kind <> 'null' THEN coalesce(array_to_string(elements, ', '), '') END AS value_text
FROM page_contents, json_each(record, '$.fields') AS field
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY page_no, record_pos, field_name ORDER BY field.id DESC) = 1
