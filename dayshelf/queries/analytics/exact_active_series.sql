-- uses: normalize_csv_sales, flatten_json_movements
SELECT
    _customer_id,
    target_date - (isodow(target_date) - 1)::INT AS week_start,
    count(*) AS line_count,
    count(DISTINCT number_store) AS stores,
    count(DISTINCT number_product) AS products,
    count(DISTINCT (number_store, number_product)) AS pairs
FROM (FROM normalize_csv_sales UNION ALL BY NAME FROM flatten_json_movements)
WHERE target_date IS NOT NULL AND number_store IS NOT NULL AND number_product IS NOT NULL AND sales_qty > 0
GROUP BY _customer_id, ROLLUP (week_start)
