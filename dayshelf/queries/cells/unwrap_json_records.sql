-- uses: master_cells
SELECT source_file AS _source_file, tenant AS _customer_id, feed, record_no, field_names, raw_number FROM master_cells
