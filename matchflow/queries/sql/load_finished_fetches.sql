-- uses: page_accounts, scan_record_pages
WITH fetches AS (
    SELECT source_table, fetch_hour, count(*) AS pages, count(fault) AS invalid_pages,
        sum(valid_records)::BIGINT AS valid_records, max(page_no) AS last_page_no,
        last(usable_body ORDER BY page_no) AS ending
    FROM page_accounts
    GROUP BY ALL
), judged AS (
    SELECT * EXCLUDE (ending),
        CASE WHEN json_type(ending, '$.offset') = 'VARCHAR' THEN nullif(ending ->> '$.offset', '') END AS open_cursor,
        CASE
            WHEN ending IS NULL OR open_cursor IS NOT NULL THEN 'cut_short'
            WHEN invalid_pages > 0 THEN 'damaged'
            ELSE 'complete'
        END AS status
    FROM fetches
), kept AS (
    SELECT source_table, fetch_hour, id
    FROM scan_record_pages JOIN page_accounts USING (source_table, page_no) JOIN judged USING (source_table, fetch_hour)
    WHERE status <> 'cut_short' AND source_table IN ('candidates', 'facilities', 'needs', 'candidate_tags', 'tracking')
    QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY page_no DESC, record_pos DESC) = 1
)
SELECT judged.*, count(id) AS records_kept FROM judged LEFT JOIN kept USING (source_table, fetch_hour) GROUP BY ALL
