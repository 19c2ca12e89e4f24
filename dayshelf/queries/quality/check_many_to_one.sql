-- uses: union_product_mappings, union_store_mappings, normalize_json_prices
SELECT lookup_name, _customer_id, lookup_key, count(*) AS row_count
FROM (
    SELECT 'product_map' AS lookup_name, _customer_id, number_product AS lookup_key FROM union_product_mappings
    UNION ALL SELECT 'store_map', _customer_id, number_store FROM union_store_mappings
    UNION ALL SELECT 'prices', _customer_id, number_product FROM normalize_json_prices
    UNION ALL SELECT 'pack_rules', tenant, $key(number_product_delivery) FROM pack_rules
)
WHERE lookup_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
