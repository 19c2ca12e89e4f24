-- uses: movement_items
SELECT
    $date(datum) AS target_date,
    $key(filialnummer) AS number_store,
    $key(artikelnummer) AS number_product,
    coalesce($number(verkaufsmenge), 0) AS sales_qty,
    coalesce($number(liefermenge), 0) AS delivery_qty,
    liefernummer AS delivery_batch,
    tenant AS _customer_id, source_file AS _source_file, entry_no, item_no,
    $number(kundenbestellmenge) AS preorder_qty,
    $seconds(uhrzeiterstervk) AS first_sale,
    $seconds(uhrzeitletztervk) AS last_sale
FROM movement_items
WHERE NOT ($bad_date(datum) OR $bad_number(verkaufsmenge) OR $bad_number(liefermenge))
