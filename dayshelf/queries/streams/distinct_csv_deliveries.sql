-- uses: normalize_csv_deliveries
SELECT DISTINCT * EXCLUDE (_source_file, line_no) FROM normalize_csv_deliveries
