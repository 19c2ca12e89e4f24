-- uses: normalize_json_products, normalize_json_prices
SELECT number_product, product_name, product_group, price, moq, _customer_id, _source_file, record_no
FROM normalize_json_products
LEFT JOIN (
    SELECT _customer_id, number_product, price
    FROM normalize_json_prices
    QUALIFY row_number() OVER (PARTITION BY _customer_id, number_product ORDER BY _source_file DESC, record_no DESC) = 1
) USING (_customer_id, number_product)
