SELECT
    $date(datum) AS target_date,
    $key(kunde_nummer) AS number_store,
    $key(artnr) AS number_product,
    coalesce($number(li_menge), 0) AS delivery_qty,
    lieferzeit AS delivery_batch,
    tenant AS _customer_id, source_file AS _source_file, line_no
FROM csv_deliveries
WHERE NOT ($bad_date(datum) OR $bad_number(li_menge))
