SELECT
    $key(nummer) AS number_store,
    filialname AS store_name,
    coalesce(strasse, '') AS street,
    coalesce(plz, '') AS postal_code,
    coalesce(ort, '') AS city,
    land AS country,
    bundesland AS state,
    street || ' – ' || postal_code || ' – ' || city AS store_address,
    tenant AS _customer_id, source_file AS _source_file, line_no
FROM csv_stores
