-- uses: daily_sales, daily_deliveries
SELECT
    _customer_id, number_store, number_product, target_date,
    coalesce(max(sales_qty), 0) AS sales_qty,
    coalesce(max(delivery_qty), 0) AS delivery_qty
FROM (FROM daily_sales UNION ALL BY NAME FROM daily_deliveries)
GROUP BY ALL
