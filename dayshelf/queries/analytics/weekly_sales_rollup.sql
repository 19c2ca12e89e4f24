-- uses: fact_daily_store_product, dim_product, dim_store
SELECT
    left(id_store::VARCHAR, 4) AS _customer_id,
    date_trunc('week', target_date)::DATE AS week_start,
    CASE WHEN grouping(state) = 1 THEN 'tenant' WHEN grouping(product_group) = 1 THEN 'state' ELSE 'group' END AS detail,
    state,
    product_group,
    sum(sales_qty)::DECIMAL(20, 2) AS sales_qty,
    coalesce(sum(sales_qty::DECIMAL(20, 2) * price), 0)::DECIMAL(28, 4) AS sales_value,
    count(DISTINCT id_store) AS stores,
    count(*) FILTER (sales_qty > 0) AS selling_days,
    avg(stockout::INT) FILTER (sales_qty > 0) AS stockout_share
FROM fact_daily_store_product
LEFT JOIN dim_product USING (id_product)
LEFT JOIN dim_store USING (id_store)
GROUP BY _customer_id, week_start, ROLLUP (state, product_group)
