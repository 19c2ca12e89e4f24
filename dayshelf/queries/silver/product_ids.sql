-- uses: union_product_mappings
SELECT id_product, number_product, _customer_id FROM union_product_mappings WHERE in_force
