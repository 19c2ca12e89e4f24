-- uses: merge_product_feeds, product_ids
-- Without the lineage columns, whose values depend on the run and on Spark's hash.
SELECT id_product, versions.* FROM merge_product_feeds AS versions LEFT JOIN product_ids USING (_customer_id, number_product)
