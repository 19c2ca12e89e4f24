-- uses: app_view_daily
SELECT _customer_id, rule_name, checked_rows, failed_rows
FROM (
    SELECT
        left(id_store::VARCHAR, 4) AS _customer_id,
        count(*) AS checked_rows,
        count(*) FILTER (product_name IS NULL) AS product_name_null,
        count(*) FILTER (number_product IS NULL) AS number_product_null,
        count(*) FILTER (number_store IS NULL) AS number_store_null,
        count(*) FILTER (store_name IS NULL) AS store_name_null,
        count(*) FILTER (length(product_name) > 255) AS product_name_too_long,
        count(*) FILTER (length(store_name) > 255) AS store_name_too_long,
        count(*) FILTER (length(store_address) > 255) AS store_address_too_long,
        count(number_product) - count(try_cast(regexp_extract(number_product, '^[+-]?\d+$') AS INT)) AS number_product_not_int,
        count(number_store) - count(try_cast(regexp_extract(number_store, '^[+-]?\d+$') AS INT)) AS number_store_not_int
    FROM app_view_daily
    GROUP BY ALL
)
UNPIVOT (failed_rows FOR rule_name IN (COLUMNS(* EXCLUDE (_customer_id, checked_rows))))
