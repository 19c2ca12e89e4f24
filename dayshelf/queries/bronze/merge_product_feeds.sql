-- uses: normalize_csv_products, enrich_product_prices
-- Without the lineage columns, whose values depend on the run and on Spark's hash.
SELECT
    number_product, product_name, product_group, price, moq, _customer_id,
    _source_file AS last_file, coalesce(line_no, record_no) AS last_position
FROM (FROM normalize_csv_products UNION ALL BY NAME FROM enrich_product_prices)
QUALIFY row_number() OVER (
    PARTITION BY number_product, product_name, product_group, price, moq, _customer_id
    ORDER BY last_file DESC, last_position DESC
) = 1
