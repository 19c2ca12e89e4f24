-- uses: union_product_mappings, union_store_mappings, resolve_product_ids, resolve_store_ids, silver_daily
SELECT
    table_name, _customer_id,
    count(*) AS row_count,
    count(*) FILTER (unmapped) AS unmapped_rows,
    sum(sales_qty)::DECIMAL(28, 4) AS sales_qty,
    sum(delivery_qty)::DECIMAL(28, 4) AS delivery_qty,
    count(*) FILTER (stockout) AS stockout_rows
FROM (
    SELECT 'sales_daily' AS table_name, _customer_id, id_product IS NULL OR id_store IS NULL AS unmapped, sales_qty, delivery_qty, stockout
    FROM silver_daily
    UNION ALL SELECT 'product_mapping', _customer_id, false, 0, 0, false FROM union_product_mappings
    UNION ALL SELECT 'store_mapping', _customer_id, false, 0, 0, false FROM union_store_mappings
    UNION ALL SELECT 'products', _customer_id, id_product IS NULL, 0, 0, false FROM resolve_product_ids
    UNION ALL SELECT 'stores', _customer_id, id_store IS NULL, 0, 0, false FROM resolve_store_ids
)
GROUP BY ALL
