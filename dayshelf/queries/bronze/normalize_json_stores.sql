-- uses: master_cells
SELECT
    $key(raw_number) AS number_store,
    store_name,
    coalesce(lines[1], '') AS street,
    coalesce(lines[code_line], '') AS postal_code,
    coalesce(lines[code_line + 1], '') AS city,
    CASE WHEN len(lines) >= 4 THEN lines[4] WHEN len(lines) >= 2 THEN lines[-1] END AS country,
    coalesce(lines[5], lines[3]) AS state,
    street || ' – ' || postal_code || ' – ' || city AS store_address,
    tenant AS _customer_id, source_file AS _source_file, record_no
FROM (
    SELECT *, list_position(list_transform(lines, lambda line: regexp_full_match(line, '\d{4,5}')), true) AS code_line
    FROM master_cells
    WHERE feed = 'stores'
)
