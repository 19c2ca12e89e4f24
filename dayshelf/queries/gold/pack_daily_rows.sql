-- uses: pack_days, dim_product
SELECT pack_days.*, price_current AS price FROM pack_days LEFT JOIN dim_product USING (id_product)
