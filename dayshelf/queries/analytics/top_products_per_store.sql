-- uses: fact_daily_store_product, dim_product
SELECT
    id_store,
    (row_number() OVER (PARTITION BY id_store ORDER BY sales_value DESC, id_product))::INT AS rank_no,
    id_product,
    product_name,
    sales_value,
    sales_value::DOUBLE / (sum(sales_value) OVER (PARTITION BY id_store))::DOUBLE AS value_share,
    stockout_days
FROM (
    SELECT
        id_store, id_product,
        sum(sales_qty::DECIMAL(20, 2) * price)::DECIMAL(28, 4) AS sales_value,
        count(*) FILTER (stockout) AS stockout_days
    FROM fact_daily_store_product
    GROUP BY ALL
)
LEFT JOIN dim_product USING (id_product)
WHERE sales_value > 0
QUALIFY rank_no <= 10
