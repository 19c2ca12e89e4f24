SELECT
    column_name,
    raw_value,
    $number(raw_value) AS parsed_value,
    CASE WHEN $blank(raw_value) THEN 'blank' WHEN $bad_number(raw_value) THEN 'bad' ELSE 'ok' END AS status,
    count(*) AS cell_count
FROM (
    SELECT 'vk_menge' AS column_name, vk_menge AS raw_value FROM csv_sales
    UNION ALL SELECT 'vk_betrag', vk_betrag FROM csv_sales
    UNION ALL SELECT 'li_menge', li_menge FROM csv_deliveries
    UNION ALL SELECT 'preis', preis FROM csv_products
    UNION ALL SELECT 'mindestbestellmenge', mindestbestellmenge FROM csv_products
)
GROUP BY column_name, raw_value
