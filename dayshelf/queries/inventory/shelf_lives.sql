-- uses: master_cells
SELECT _customer_id, number_product, days::INT AS shelf_life_days
FROM (
    SELECT tenant AS _customer_id, $key(raw_number) AS number_product, $number(raw_shelf_life) AS days
    FROM master_cells
    WHERE feed = 'products'
    QUALIFY row_number() OVER (PARTITION BY tenant, number_product ORDER BY source_file DESC, record_no DESC) = 1
)
WHERE days >= 1 AND days % 1 = 0
