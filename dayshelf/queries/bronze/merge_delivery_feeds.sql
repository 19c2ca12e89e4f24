-- uses: normalize_csv_deliveries, flatten_json_movements
-- Without the lineage columns, whose values depend on the run and on Spark's hash.
SELECT DISTINCT target_date, number_store, number_product, delivery_qty, delivery_batch, _customer_id, sales_qty, _source_file
FROM (SELECT * EXCLUDE (_source_file) FROM normalize_csv_deliveries UNION ALL BY NAME FROM flatten_json_movements)
