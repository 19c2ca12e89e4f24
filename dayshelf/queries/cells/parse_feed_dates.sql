-- uses: movement_entries
SELECT
    feed,
    raw_value,
    $date(raw_value) AS target_date,
    CASE WHEN $blank(raw_value) THEN 'blank' WHEN $bad_date(raw_value) THEN 'bad' ELSE 'ok' END AS status,
    count(*) AS cell_count
FROM (
    SELECT 'sales' AS feed, datum AS raw_value FROM csv_sales
    UNION ALL SELECT 'deliveries', datum FROM csv_deliveries
    UNION ALL SELECT 'movements', entry.datum FROM movement_entries WHERE entry IS NOT NULL
)
GROUP BY feed, raw_value
