SELECT tenant AS _customer_id, kind, raw_value, $key(raw_value) AS canonical_key, count(*) AS cell_count
FROM (
    SELECT tenant, 'store' AS kind, kunde AS raw_value FROM csv_sales
    UNION ALL SELECT tenant, 'product', artikel FROM csv_sales
    UNION ALL SELECT tenant, 'store', kunde_nummer FROM csv_deliveries
    UNION ALL SELECT tenant, 'product', artnr FROM csv_deliveries
)
GROUP BY tenant, kind, raw_value
