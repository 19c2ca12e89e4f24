-- uses: merge_sales_feeds
SELECT _customer_id, number_store, number_product, target_date, sum(sales_qty)::DECIMAL(18, 4) AS sales_qty, count(*) AS line_count
FROM merge_sales_feeds
GROUP BY ALL
