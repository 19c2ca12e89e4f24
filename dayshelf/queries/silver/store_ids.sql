-- uses: union_store_mappings
SELECT id_store, number_store, _customer_id FROM union_store_mappings WHERE in_force
