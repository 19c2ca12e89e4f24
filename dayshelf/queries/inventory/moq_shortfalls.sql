-- uses: fact_days, dim_product
SELECT
    id_product, moq,
    count(*) AS delivery_days,
    count(*) FILTER (delivery_qty < moq) AS short_days,
    count(DISTINCT id_store) FILTER (delivery_qty < moq) AS short_stores,
    (sum(moq - delivery_qty) FILTER (delivery_qty < moq))::DECIMAL(20, 2) AS missing_qty
FROM fact_days
JOIN dim_product USING (id_product)
WHERE delivery_qty > 0 AND moq > 0
GROUP BY id_product, moq
HAVING short_days > 0
