-- uses: normalize_json_stores, master_cells
WITH searched AS (
    SELECT
        source_file AS _source_file,
        record_no,
        list_filter(
            list_transform(
                lines,
                lambda line: regexp_extract(line, '(?:^|\D)(\d{4,5})[$space()]+([^$space(),][^,]*)', ['code', 'town'])
            ),
            lambda found: found.code != ''
        )[1] AS shared
    FROM master_cells
)
SELECT
    _source_file, record_no, _customer_id, number_store,
    CASE WHEN s.postal_code != '' THEN s.postal_code ELSE coalesce(shared.code, '') END AS postal_code,
    CASE WHEN s.postal_code != '' THEN s.city ELSE coalesce($strip(shared.town), '') END AS city,
    CASE WHEN s.postal_code != '' THEN 'own_line' WHEN shared IS NOT NULL THEN 'shared_line' ELSE 'none' END AS found_by
FROM normalize_json_stores AS s
JOIN searched USING (_source_file, record_no)
