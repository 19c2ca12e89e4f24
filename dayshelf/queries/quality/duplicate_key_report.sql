-- uses: normalize_csv_sales, normalize_csv_deliveries, flatten_json_movements, merge_sales_feeds, merge_delivery_feeds
-- uses: normalize_csv_products, enrich_product_prices, merge_product_feeds
-- uses: normalize_csv_stores, normalize_json_stores, merge_store_feeds
SELECT
    table_name, _customer_id, number_store, number_product, target_date,
    count(*) FILTER (NOT kept) AS input_rows,
    count(*) FILTER (kept) AS kept_rows
FROM (
    SELECT 'sales_all' AS table_name, false AS kept, * FROM normalize_csv_sales
    UNION ALL BY NAME SELECT 'sales_all' AS table_name, false AS kept, * FROM flatten_json_movements
    UNION ALL BY NAME SELECT 'sales_all' AS table_name, true AS kept, * FROM merge_sales_feeds
    UNION ALL BY NAME SELECT 'deliveries_all' AS table_name, false AS kept, * FROM normalize_csv_deliveries
    UNION ALL BY NAME SELECT 'deliveries_all' AS table_name, false AS kept, * FROM flatten_json_movements
    UNION ALL BY NAME SELECT 'deliveries_all' AS table_name, true AS kept, * FROM merge_delivery_feeds
    UNION ALL BY NAME SELECT 'products_all' AS table_name, false AS kept, * FROM normalize_csv_products
    UNION ALL BY NAME SELECT 'products_all' AS table_name, false AS kept, * FROM enrich_product_prices
    UNION ALL BY NAME SELECT 'products_all' AS table_name, true AS kept, * FROM merge_product_feeds
    UNION ALL BY NAME SELECT 'stores_all' AS table_name, false AS kept, * FROM normalize_csv_stores
    UNION ALL BY NAME SELECT 'stores_all' AS table_name, false AS kept, * FROM normalize_json_stores
    UNION ALL BY NAME SELECT 'stores_all' AS table_name, true AS kept, * FROM merge_store_feeds
)
GROUP BY ALL
HAVING input_rows > 1
