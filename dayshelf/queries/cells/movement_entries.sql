SELECT source_file, tenant, generate_subscripts(filiale, 1)::BIGINT AS entry_no, unnest(filiale) AS entry
FROM json_movements
