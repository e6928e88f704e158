-- uses: delivered_fields
SELECT source_table, field_name, json_kind, count(*) AS occurrences, count(DISTINCT raw_name) AS spellings,
    min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at,
    row_number() OVER (PARTITION BY source_table, field_name ORDER BY occurrences DESC, json_kind) = 1 AS is_usual_kind
FROM delivered_fields
GROUP BY source_table, field_name, json_kind
