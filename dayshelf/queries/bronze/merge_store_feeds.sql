-- uses: normalize_csv_stores, normalize_json_stores
-- Without the lineage columns, whose values depend on the run and on Spark's hash.
SELECT
    number_store, store_name, street, postal_code, city, country, state, store_address, _customer_id,
    _source_file AS last_file, coalesce(line_no, record_no) AS last_position
FROM (FROM normalize_csv_stores UNION ALL BY NAME FROM normalize_json_stores)
QUALIFY row_number() OVER (
    PARTITION BY number_store, store_name, street, postal_code, city, country, state, store_address, _customer_id
    ORDER BY last_file DESC, last_position DESC
) = 1
