-- uses: merge_store_feeds, store_ids
-- Without the lineage columns, whose values depend on the run and on Spark's hash.
SELECT id_store, versions.* FROM merge_store_feeds AS versions LEFT JOIN store_ids USING (_customer_id, number_store)
