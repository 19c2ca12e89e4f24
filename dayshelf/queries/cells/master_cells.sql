-- uses: master_records
SELECT
    source_file, tenant, feed, record_no,
    list_sort(list_distinct(json_keys(record))) AS field_names,
    CASE feed WHEN 'stores' THEN record ->> 'FilialNummer' ELSE record ->> 'ArtikelNummer' END AS raw_number,
    record ->> 'ArtikelPreis' AS raw_price,
    record ->> 'ArtikelName' AS product_name,
    record ->> 'Artikelgruppe' AS product_group,
    record ->> 'BestellMindestEinheit' AS raw_moq,
    record ->> 'ArtikelHaltbarTage' AS raw_shelf_life,
    record ->> 'FilialName' AS store_name,
    list_filter(
        list_transform(string_split(coalesce(record ->> 'FilialAnschrift', ''), chr(10)), lambda line: $strip(line)),
        lambda line: line != ''
    ) AS lines
FROM master_records
