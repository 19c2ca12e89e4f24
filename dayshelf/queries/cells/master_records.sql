-- DuckDB takes the first of repeated names, so this holds only for documents that repeat none.
WITH documents AS (
    SELECT
        source_file, tenant, feed,
        CASE feed WHEN 'prices' THEN 'Verkaufspreise' WHEN 'products' THEN 'Artikel' WHEN 'stores' THEN 'Filialliste' END AS wrapper,
        CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM json_masters
),
envelopes AS (
    SELECT * EXCLUDE (document, listed), generate_subscripts(listed, 1) AS envelope_no, unnest(listed) AS envelope
    FROM (SELECT *, CASE json_type(document) WHEN 'ARRAY' THEN document -> '$[*]' ELSE [document] END AS listed FROM documents)
),
contents AS (
    SELECT
        *,
        CASE
            WHEN json_type(envelope -> wrapper) != 'VARCHAR' THEN envelope -> wrapper
            WHEN json_valid(envelope ->> wrapper) THEN (envelope ->> wrapper)::JSON
        END AS content
    FROM envelopes
    WHERE json_type(envelope) = 'OBJECT'
),
candidates AS (
    SELECT
        source_file, tenant, feed, envelope_no,
        list_filter(
            CASE
                WHEN json_type(content) = 'ARRAY' THEN content -> '$[*]'
                WHEN feed != 'prices' OR list_has_all(json_keys(content), ['ArtikelNummer', 'ArtikelPreis']) THEN [content]
                ELSE content -> wrapper -> '$[*]'
            END,
            lambda value: json_type(value) = 'OBJECT'
        ) AS direct,
        list_filter(
            json_extract(envelope, '$.*').list_transform(lambda value: value.json_extract(wrapper).json_extract('$[*]')).flatten(),
            lambda value: json_type(value) = 'OBJECT'
        ) AS nested,
        CASE WHEN len(direct) > 0 THEN direct ELSE nested END AS records
    FROM contents
)
SELECT source_file, tenant, feed, row_number() OVER (PARTITION BY source_file ORDER BY envelope_no, place) AS record_no, record
FROM (
    SELECT source_file, tenant, feed, envelope_no, generate_subscripts(records, 1) AS place, unnest(records) AS record
    FROM candidates
)
