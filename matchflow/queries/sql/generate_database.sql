-- uses: kept_fields
SELECT source_table, id, page_no, count(field_name)::INTEGER AS field_count,
    coalesce(string_agg(field_name || '=' || coalesce(value_text, ''), '|' ORDER BY field_name), '') AS content
FROM kept_fields
GROUP BY ALL
