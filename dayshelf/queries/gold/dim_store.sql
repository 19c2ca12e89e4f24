-- uses: resolve_store_ids
SELECT id_store, number_store, store_name, street, postal_code, city, country, state, store_address
FROM resolve_store_ids
WHERE id_store IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_store ORDER BY last_file DESC, last_position DESC) = 1
