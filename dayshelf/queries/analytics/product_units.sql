-- uses: master_records, normalize_json_products, product_ids, features_ml_daily
SELECT
    id_product, unit, moq, moq_unit,
    coalesce(selling_days, 0) AS selling_days, coalesce(fractional_days, 0) AS fractional_days
FROM (
    SELECT id_product, nullif($strip(raw_unit), '') AS unit, moq, nullif($strip(raw_moq_unit), '') AS moq_unit
    FROM normalize_json_products
    JOIN product_ids USING (_customer_id, number_product)
    JOIN (
        SELECT
            source_file AS _source_file, record_no,
            record ->> 'ArtikelMasseinheit' AS raw_unit, record ->> 'BestellMindestMasseinheit' AS raw_moq_unit
        FROM master_records
    ) USING (_source_file, record_no)
    QUALIFY row_number() OVER (PARTITION BY id_product ORDER BY _source_file DESC, record_no DESC) = 1
)
LEFT JOIN (
    SELECT id_product, count(*) AS selling_days, count(*) FILTER (sales_qty % 1 != 0) AS fractional_days
    FROM features_ml_daily
    WHERE sales_qty > 0
    GROUP BY id_product
) USING (id_product)
