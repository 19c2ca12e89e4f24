-- uses: normalize_csv_sales
WITH offending AS (
    SELECT 'negative_sales' AS issue, * FROM normalize_csv_sales WHERE sales_qty < 0
    UNION ALL SELECT 'no_store', * FROM normalize_csv_sales WHERE number_store IS NULL
),
rendered AS (
    SELECT
        *,
        list_transform(
            [_source_file, number_store],
            lambda text: coalesce(
                '''' || text.replace('\', '\\').replace('''', '\''').replace(chr(10), '\n').replace(chr(13), '\r') || '''',
                'None'
            )
        ) AS texts
    FROM offending
)
SELECT
    issue,
    format(
        '2025-03-10 06:00:00 | {} | file={}, line={}, store={}, qty={}, layer=bronze',
        issue, texts[1], line_no, texts[2], sales_qty::VARCHAR
    ) AS log_line
FROM rendered
