-- uses: resolve_product_ids
SELECT id_product, number_product, product_name, product_group, moq, try_cast(round(price, 2) AS DECIMAL(10, 2)) AS price_current
FROM resolve_product_ids
WHERE id_product IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_product ORDER BY last_file DESC, last_position DESC) = 1
