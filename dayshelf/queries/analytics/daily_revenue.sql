-- uses: normalize_csv_sales
SELECT
    _customer_id, number_store, number_product, target_date,
    sum(sales_qty)::DECIMAL(18, 4) AS sales_qty,
    sum(amount)::DECIMAL(18, 4) AS sales_amount,
    CASE
        WHEN sum(sales_qty) FILTER (amount IS NOT NULL) > 0
        THEN sum(amount)::DOUBLE / (sum(sales_qty) FILTER (amount IS NOT NULL))::DOUBLE
    END AS unit_price
FROM (
    SELECT DISTINCT _customer_id, _source_file, target_date, number_store, number_product, sales_qty, $number(vk_betrag) AS amount
    FROM normalize_csv_sales AS typed
    JOIN csv_sales ON source_file = _source_file AND csv_sales.line_no = typed.line_no
)
WHERE number_store IS NOT NULL AND number_product IS NOT NULL AND year(target_date) BETWEEN 2018 AND 2035
GROUP BY _customer_id, number_store, number_product, target_date
