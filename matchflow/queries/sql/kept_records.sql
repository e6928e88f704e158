-- The last arrival of each record of the five tables.
-- uses: scan_record_pages
SELECT *
FROM scan_record_pages
WHERE source_table IN ('candidates', 'facilities', 'needs', 'candidate_tags', 'tracking')
QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY page_no DESC, record_pos DESC) = 1
