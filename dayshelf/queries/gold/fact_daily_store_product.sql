-- uses: fact_days, dim_product
SELECT fact_days.*, price_current AS price FROM fact_days LEFT JOIN dim_product USING (id_product)
