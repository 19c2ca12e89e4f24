-- uses: normalize_csv_sales, flatten_json_movements
-- Without the lineage columns, whose values depend on the run and on Spark's hash.
SELECT DISTINCT target_date, number_store, number_product, sales_qty, _customer_id, _source_file, delivery_qty, delivery_batch
FROM (FROM normalize_csv_sales UNION ALL BY NAME FROM flatten_json_movements)
