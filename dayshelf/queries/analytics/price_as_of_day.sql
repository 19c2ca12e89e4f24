-- uses: fact_days, normalize_csv_products, normalize_json_prices, product_ids
WITH notices AS (
    SELECT id_product, price, arrived_at::DATE AS price_date
    FROM (FROM normalize_csv_products UNION ALL BY NAME FROM normalize_json_prices)
    JOIN product_ids USING (_customer_id, number_product)
    JOIN feed_files ON source_file = _source_file
    WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_product, price_date ORDER BY source_file DESC, coalesce(line_no, record_no) DESC) = 1
),
earliest AS (FROM notices QUALIFY row_number() OVER (PARTITION BY id_product ORDER BY price_date) = 1)
SELECT
    fact.id_product, id_store, target_date,
    coalesce(known.price, earliest.price) AS price,
    coalesce(known.price_date, earliest.price_date) AS price_date
FROM fact_days AS fact
ASOF LEFT JOIN notices AS known ON known.id_product = fact.id_product AND known.price_date <= target_date
LEFT JOIN earliest ON earliest.id_product = fact.id_product
