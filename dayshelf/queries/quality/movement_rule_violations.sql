-- uses: normalize_csv_sales, normalize_csv_deliveries, flatten_json_movements
SELECT
    feed, _customer_id, _source_file,
    coalesce(line_no, entry_no) AS record_no,
    coalesce(item_no, 0) AS item_no,
    list_filter(
        [
            CASE WHEN target_date IS NULL THEN 'no_date' END,
            CASE WHEN year(target_date) NOT BETWEEN 2018 AND 2035 THEN 'date_out_of_range' END,
            CASE WHEN number_store IS NULL THEN 'no_store' END,
            CASE WHEN number_product IS NULL THEN 'no_product' END,
            CASE WHEN sales_qty < 0 OR delivery_qty < 0 THEN 'negative_qty' END
        ],
        lambda name: name IS NOT NULL
    ) AS failed_rules
FROM (
    SELECT 'sales' AS feed, * FROM normalize_csv_sales
    UNION ALL BY NAME SELECT 'deliveries' AS feed, * FROM normalize_csv_deliveries
    UNION ALL BY NAME SELECT 'movements' AS feed, * FROM flatten_json_movements
)
WHERE len(failed_rules) > 0
