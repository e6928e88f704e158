-- Each page once, with what is wrong with it and the numbers of its records.
-- uses: page_contents
SELECT p.source_table, page_no, date_trunc('hour', timezone('UTC', p.fetched_at)) AS fetch_hour,
    max(reason) FILTER (record_pos = -1) AS fault,
    count(record_pos) FILTER (reason IS NULL) AS valid_records,
    count(reason) FILTER (record_pos >= 0) AS invalid_records,
    CASE WHEN fault IS NULL THEN any_value(body) END AS usable_body
FROM (SELECT DISTINCT * FROM record_pages) p LEFT JOIN page_contents USING (page_no)
GROUP BY 1, 2, 3
