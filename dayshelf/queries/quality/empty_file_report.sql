SELECT
    tenant AS _customer_id,
    source_file AS _source_file,
    CASE WHEN header_line IS NULL THEN 'zero_bytes' ELSE 'header_only' END AS kind
FROM feed_files
WHERE feed = 'sales' AND ends_with(source_file, '.csv') AND source_file NOT IN (SELECT source_file FROM csv_sales)
