-- uses: merge_sales_feeds, merge_delivery_feeds, merge_product_feeds, merge_store_feeds
SELECT
    table_name, _customer_id,
    count(*) AS row_count,
    count(DISTINCT number_store) AS stores,
    count(DISTINCT number_product) AS products,
    coalesce(sum(figure), 0)::DECIMAL(28, 4) AS total
FROM (
    SELECT 'sales_all' AS table_name, _customer_id, number_store, number_product, sales_qty AS figure FROM merge_sales_feeds
    UNION ALL SELECT 'deliveries_all', _customer_id, number_store, number_product, delivery_qty FROM merge_delivery_feeds
    UNION ALL SELECT 'products_all', _customer_id, NULL, number_product, price FROM merge_product_feeds
    UNION ALL SELECT 'stores_all', _customer_id, number_store, NULL, NULL FROM merge_store_feeds
)
GROUP BY ALL
