SELECT id_product, number_product::VARCHAR AS number_product, _customer_id, bool_or(place = 1) AS in_force
FROM (
    SELECT
        *,
        left(id_product::VARCHAR, 4) AS _customer_id,
        row_number() OVER (PARTITION BY _customer_id, number_product ORDER BY source_file DESC, line_no DESC) AS place
    FROM product_map
    WHERE id_product IS NOT NULL AND number_product IS NOT NULL
)
GROUP BY ALL
