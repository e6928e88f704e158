-- uses: kept_fields
SELECT source_table, field_name,
    row_number() OVER (PARTITION BY source_table ORDER BY field_name)::INTEGER AS column_no,
    count(*) AS records_with_field,
    count(*) FILTER (value_text <> '') AS records_filled,
    (SELECT count(*) FROM kept_records r WHERE r.source_table = f.source_table) AS records_total
FROM kept_fields f
WHERE field_name IS NOT NULL
GROUP BY source_table, field_name
