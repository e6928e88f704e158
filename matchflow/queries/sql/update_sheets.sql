-- uses: discover_header, kept_documents
WITH headers AS (
    SELECT source_table, list(field_name ORDER BY column_no) AS names
    FROM discover_header
    WHERE source_table <> 'candidate_tags'
    GROUP BY ALL
)
SELECT source_table AS sheet, true AS is_header, len(names)::INTEGER AS cell_count, array_to_string(names, '|') AS line
FROM headers
UNION ALL
SELECT source_table, false, len(names)::INTEGER,
    array_to_string(list_transform(names, lambda name: coalesce(texts[name], '')), '|')
FROM headers JOIN kept_documents USING (source_table)
