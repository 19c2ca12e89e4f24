-- uses: normalize_csv_sales, flatten_json_movements, merge_sales_feeds, rejected_movements, silver_daily, fact_days
SELECT
    _customer_id,
    coalesce(sum(sales_qty) FILTER (stage = 'feed'), 0)::DECIMAL(28, 4) AS feed_qty,
    coalesce(sum(sales_qty) FILTER (stage = 'bronze'), 0)::DECIMAL(28, 4) AS bronze_qty,
    coalesce(sum(sales_qty) FILTER (stage = 'rejected'), 0)::DECIMAL(28, 4) AS rejected_qty,
    coalesce(sum(sales_qty) FILTER (stage = 'silver'), 0)::DECIMAL(28, 4) AS silver_qty,
    coalesce(sum(sales_qty) FILTER (stage = 'gold'), 0)::DECIMAL(28, 4) AS gold_qty
FROM (
    SELECT 'feed' AS stage, _customer_id, sales_qty FROM normalize_csv_sales
    UNION ALL SELECT 'feed', _customer_id, sales_qty FROM flatten_json_movements
    UNION ALL SELECT 'bronze', _customer_id, sales_qty FROM merge_sales_feeds
    UNION ALL SELECT 'rejected', _customer_id, sales_qty FROM rejected_movements
    UNION ALL SELECT 'silver', _customer_id, sales_qty FROM silver_daily WHERE id_product IS NOT NULL AND id_store IS NOT NULL
    UNION ALL SELECT 'gold', left(id_store::VARCHAR, 4), sales_qty FROM fact_days
)
GROUP BY ALL
HAVING bool_or(stage = 'feed')
