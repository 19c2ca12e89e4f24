-- uses: master_cells
SELECT
    NULL::DATE AS target_date,
    $key(raw_number) AS number_product,
    $number(raw_price) AS price,
    tenant AS _customer_id, source_file AS _source_file, record_no
FROM master_cells
WHERE feed = 'prices' AND NOT $bad_number(raw_price)
