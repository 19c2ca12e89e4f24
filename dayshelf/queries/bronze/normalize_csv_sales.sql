SELECT
    $date(datum) AS target_date,
    $key(kunde) AS number_store,
    $key(artikel) AS number_product,
    coalesce($number(vk_menge), 0) AS sales_qty,
    tenant AS _customer_id, source_file AS _source_file, line_no
FROM csv_sales
WHERE NOT ($bad_date(datum) OR $bad_number(vk_menge))
