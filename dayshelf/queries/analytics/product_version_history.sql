-- uses: normalize_csv_products, normalize_json_products
WITH per_file AS (
    FROM (FROM normalize_csv_products UNION ALL BY NAME FROM normalize_json_products)
    WHERE number_product IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _customer_id, number_product, _source_file ORDER BY coalesce(line_no, record_no) DESC) = 1
),
changes AS (
    FROM per_file
    QUALIFY (product_name, product_group, price, moq) IS DISTINCT FROM
        lag((product_name, product_group, price, moq)) OVER (PARTITION BY _customer_id, number_product ORDER BY _source_file)
)
SELECT
    _customer_id, number_product,
    (row_number() OVER product)::INT AS version_no,
    product_name, product_group, price, moq,
    _source_file AS from_file,
    lead(_source_file) OVER product AS to_file,
    to_file IS NULL AS is_current
FROM changes
WINDOW product AS (PARTITION BY _customer_id, number_product ORDER BY _source_file)
