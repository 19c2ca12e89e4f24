-- uses: master_cells
SELECT
    $key(raw_number) AS number_product,
    product_name,
    product_group,
    coalesce($number(raw_moq), 0)::INT AS moq,
    tenant AS _customer_id, source_file AS _source_file, record_no
FROM master_cells
WHERE feed = 'products' AND NOT $bad_number(raw_moq) AND coalesce($number(raw_moq), 0) % 1 = 0
