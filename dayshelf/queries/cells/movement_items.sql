-- uses: movement_entries
SELECT source_file, tenant, entry_no, item_no, entry.datum, entry.filialnummer, item.*
FROM (
    SELECT *, generate_subscripts(entry.artikelhistory, 1)::BIGINT AS item_no, unnest(entry.artikelhistory) AS item
    FROM movement_entries
    UNION ALL
    SELECT *, 0, NULL FROM movement_entries WHERE coalesce(len(entry.artikelhistory), 0) = 0
)
