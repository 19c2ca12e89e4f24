-- uses: master_cells
WITH required(feed, field_name) AS (
    VALUES
        ('prices', 'ArtikelNummer'), ('prices', 'ArtikelPreis'),
        ('products', 'ArtikelNummer'), ('products', 'ArtikelName'),
        ('stores', 'FilialNummer'), ('stores', 'FilialName'), ('stores', 'FilialAnschrift')
),
per_file AS (
    SELECT
        tenant, feed, field_name, source_file,
        count(record_no) AS records,
        count(*) FILTER (list_contains(field_names, field_name)) AS carriers
    FROM json_masters
    JOIN required USING (feed)
    LEFT JOIN master_cells USING (tenant, feed, source_file)
    GROUP BY ALL
)
SELECT
    tenant AS _customer_id, feed, field_name,
    count(*) AS file_count,
    count(*) FILTER (records = 0) AS files_without_records,
    count(*) FILTER (records > 0 AND carriers = 0) AS files_lacking,
    sum(records)::BIGINT AS record_count,
    sum(carriers)::BIGINT AS records_with_field,
    sum(carriers) > 0 AS passed
FROM per_file
GROUP BY ALL
