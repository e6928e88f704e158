-- uses: page_contents
SELECT page_no, record_pos, source_table, fetched_at, reason FROM page_contents WHERE reason IS NOT NULL
