-- The kept records with their fields as maps, read as text, as lists and as flags.
-- uses: kept_fields
SELECT source_table, id, timezone('UTC', created_at) AS created_at,
    map_from_entries(list((coalesce(field_name, ' '), value_text))) AS texts,
    map_from_entries(list((coalesce(field_name, ' '), elements))) AS lists,
    map_from_entries(list((coalesce(field_name, ' '), CASE
        WHEN json_kind = 'number' THEN value_text::DOUBLE <> 0
        WHEN json_kind <> 'null' THEN value::VARCHAR NOT IN ('false', '""', '[]', '{}')
    END))) AS flags,
    max(try_cast(regexp_extract(value::VARCHAR, '^-?\d+$') AS BIGINT)) FILTER (field_name = 'count') AS logged_count
FROM kept_fields
GROUP BY ALL
