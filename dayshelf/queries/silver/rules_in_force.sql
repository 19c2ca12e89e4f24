SELECT
    tenant AS _customer_id,
    pack AS number_product,
    coalesce($key(number_product_sales), pack) AS content,
    coalesce(factor, 1)::DECIMAL(10, 4) AS factor
FROM (SELECT *, $key(number_product_delivery) AS pack FROM pack_rules)
WHERE pack IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tenant, pack ORDER BY source_file DESC, line_no DESC) = 1
