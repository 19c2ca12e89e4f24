-- uses: normalize_csv_sales, normalize_csv_deliveries, flatten_json_movements, parse_error_quarantine
WITH feed_rows AS (
    SELECT 'sales' AS feed, _source_file AS source_file, target_date, true AS good FROM normalize_csv_sales
    UNION ALL SELECT 'deliveries', _source_file, target_date, true FROM normalize_csv_deliveries
    UNION ALL SELECT 'movements', _source_file, target_date, true FROM flatten_json_movements
    UNION ALL
    SELECT feed, _source_file, NULL, false FROM (SELECT DISTINCT feed, _source_file, record_no, item_no FROM parse_error_quarantine)
)
SELECT
    tenant AS _customer_id, feed, run_date,
    count(DISTINCT source_file) AS file_count,
    count(*) FILTER (good IS NULL) AS empty_files,
    count(*) FILTER (good) AS good_rows,
    count(*) FILTER (NOT good) AS bad_rows,
    count(*) FILTER (good AND target_date < run_date - 1) AS late_rows,
    max(target_date) FILTER (good AND target_date <= run_date) AS newest_date
FROM (SELECT *, arrived_at::DATE AS run_date FROM feed_files)
LEFT JOIN feed_rows USING (feed, source_file)
WHERE (feed IN ('sales', 'deliveries') AND ends_with(source_file, '.csv')) OR (feed = 'movements' AND ends_with(source_file, '.json'))
GROUP BY tenant, feed, run_date
