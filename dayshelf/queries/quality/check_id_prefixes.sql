SELECT
    kind, tenant AS _customer_id, source_file AS _source_file, line_no, global_id, local_number,
    left(global_id::VARCHAR, 4) AS id_tenant
FROM (
    SELECT 'product' AS kind, tenant, source_file, line_no, id_product AS global_id, number_product AS local_number FROM product_map
    UNION ALL SELECT 'store', tenant, source_file, line_no, id_store, number_store FROM store_map
)
WHERE global_id IS NULL OR id_tenant != tenant
