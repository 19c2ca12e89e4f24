-- uses: features_ml_daily
SELECT
    *,
    lag(sales_qty, 1) OVER pair AS sales_lag_1,
    lag(sales_qty, 7) OVER pair AS sales_lag_7,
    avg(sales_qty) OVER (pair ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS sales_mean_7,
    avg(sales_qty) OVER (pair ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS sales_mean_28,
    coalesce(sum(stockout::INT) OVER (pair ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0)::INT AS stockout_days_7,
    isodow(target_date)::INT AS day_of_week,
    weekofyear(target_date)::INT AS iso_week,
    month(target_date)::INT AS month_no
FROM features_ml_daily
WINDOW pair AS (PARTITION BY id_store, id_product ORDER BY target_date)
