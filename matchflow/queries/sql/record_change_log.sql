-- uses: scan_record_pages, delivered_fields
WITH grid AS (
    SELECT page_no, record_pos, field_name, source_table, id,
        lag(value_text) OVER versions AS old_value, value_text AS new_value, row_number() OVER versions AS version
    FROM scan_record_pages
    JOIN (SELECT DISTINCT source_table, id, field_name FROM delivered_fields) USING (source_table, id)
    LEFT JOIN delivered_fields USING (page_no, record_pos, source_table, id, field_name)
    WINDOW versions AS (PARTITION BY source_table, id, field_name ORDER BY page_no, record_pos)
)
SELECT * EXCLUDE (version),
    CASE WHEN old_value IS NULL THEN 'set' WHEN new_value IS NULL THEN 'cleared' ELSE 'changed' END AS change_kind
FROM grid
WHERE version > 1 AND old_value IS DISTINCT FROM new_value
