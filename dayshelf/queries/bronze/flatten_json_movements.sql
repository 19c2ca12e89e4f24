-- uses: typed_items
SELECT * EXCLUDE (preorder_qty, first_sale, last_sale) FROM typed_items
