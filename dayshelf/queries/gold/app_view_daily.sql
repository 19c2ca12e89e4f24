-- uses: fact_daily_store_product, dim_product, dim_store
SELECT fact.*, product_name, number_product, moq, number_store, store_name, store_address
FROM fact_daily_store_product AS fact
LEFT JOIN dim_product USING (id_product)
LEFT JOIN dim_store USING (id_store)
