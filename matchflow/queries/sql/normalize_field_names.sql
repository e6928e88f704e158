-- uses: delivered_fields
SELECT page_no, record_pos, field_name, source_table, id, value_text FROM delivered_fields
