-- uses: movement_items, master_cells
WITH cells(feed, _customer_id, _source_file, record_no, item_no, field_name, raw_value) AS (
    SELECT 'sales', tenant, source_file, line_no, 0::BIGINT, 'datum', datum FROM csv_sales
    UNION ALL SELECT 'sales', tenant, source_file, line_no, 0, 'vk_menge', vk_menge FROM csv_sales
    UNION ALL SELECT 'deliveries', tenant, source_file, line_no, 0, 'datum', datum FROM csv_deliveries
    UNION ALL SELECT 'deliveries', tenant, source_file, line_no, 0, 'li_menge', li_menge FROM csv_deliveries
    UNION ALL SELECT 'movements', tenant, source_file, entry_no, item_no, 'datum', datum FROM movement_items
    UNION ALL SELECT 'movements', tenant, source_file, entry_no, item_no, 'verkaufsmenge', verkaufsmenge FROM movement_items
    UNION ALL SELECT 'movements', tenant, source_file, entry_no, item_no, 'liefermenge', liefermenge FROM movement_items
    UNION ALL SELECT 'csv_products', tenant, source_file, line_no, 0, 'preis', preis FROM csv_products
    UNION ALL SELECT 'csv_products', tenant, source_file, line_no, 0, 'mindestbestellmenge', mindestbestellmenge FROM csv_products
    UNION ALL
    SELECT 'json_products', tenant, source_file, record_no, 0, 'BestellMindestEinheit', raw_moq FROM master_cells WHERE feed = 'products'
    UNION ALL
    SELECT 'prices', tenant, source_file, record_no, 0, 'ArtikelPreis', raw_price FROM master_cells WHERE feed = 'prices'
)
SELECT
    *,
    CASE
        WHEN field_name = 'datum' THEN CASE WHEN $bad_date(raw_value) THEN 'bad_date' END
        WHEN $bad_number(raw_value) THEN 'bad_number'
        WHEN field_name IN ('mindestbestellmenge', 'BestellMindestEinheit') AND $number(raw_value) % 1 != 0 THEN 'not_whole'
    END AS reason
FROM cells
WHERE reason IS NOT NULL
