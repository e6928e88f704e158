-- The fields of the kept records; a record without any has one row of nulls.
-- uses: kept_records, delivered_fields
SELECT * FROM kept_records LEFT JOIN delivered_fields USING (page_no, record_pos, source_table, id)
