-- uses: dim_product, dim_store, fact_days
SELECT
    unnest(['fact_daily_store_product', 'features_ml_daily', 'app_view_daily']) AS table_name,
    left(id_product::VARCHAR, 4) AS _customer_id,
    count(*) AS row_count,
    min(target_date) AS first_date,
    max(target_date) AS last_date,
    sum(sales_qty)::DECIMAL(20, 2) AS sales_qty,
    count(*) FILTER (stockout) AS stockout_rows
FROM fact_days
GROUP BY _customer_id
UNION ALL SELECT 'dim_product', left(id_product::VARCHAR, 4), count(*), NULL, NULL, NULL, NULL FROM dim_product GROUP BY 2
UNION ALL SELECT 'dim_store', left(id_store::VARCHAR, 4), count(*), NULL, NULL, NULL, NULL FROM dim_store GROUP BY 2
