SELECT
    $key(artnr) AS number_product,
    bezeichnung AS product_name,
    artikelgruppe AS product_group,
    $number(preis) AS price,
    coalesce($number(mindestbestellmenge), 0)::INT AS moq,
    tenant AS _customer_id, source_file AS _source_file, line_no
FROM csv_products
WHERE NOT ($bad_number(preis) OR $bad_number(mindestbestellmenge)) AND coalesce($number(mindestbestellmenge), 0) % 1 = 0
