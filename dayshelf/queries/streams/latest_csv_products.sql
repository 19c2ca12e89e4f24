-- uses: normalize_csv_products, product_ids
SELECT
    id_product, number_product, product_name, product_group, moq,
    try_cast(round(price, 2) AS DECIMAL(10, 2)) AS price_current,
    _source_file
FROM normalize_csv_products
JOIN product_ids USING (_customer_id, number_product)
QUALIFY row_number() OVER (PARTITION BY id_product ORDER BY _source_file DESC, line_no DESC) = 1
