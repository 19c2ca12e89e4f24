SELECT id_store, number_store::VARCHAR AS number_store, _customer_id, bool_or(place = 1) AS in_force
FROM (
    SELECT
        *,
        left(id_store::VARCHAR, 4) AS _customer_id,
        row_number() OVER (PARTITION BY _customer_id, number_store ORDER BY source_file DESC, line_no DESC) AS place
    FROM store_map
    WHERE id_store IS NOT NULL AND number_store IS NOT NULL
)
GROUP BY ALL
