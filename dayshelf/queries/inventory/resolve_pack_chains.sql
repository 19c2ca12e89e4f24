-- uses: rules_in_force
WITH RECURSIVE walks(_customer_id, pack, visited, reached, total_factor) AS (
    SELECT _customer_id, number_product, [number_product], content, factor::DOUBLE FROM rules_in_force
    UNION ALL
    SELECT walks._customer_id, pack, list_append(visited, reached), content, total_factor * factor::DOUBLE
    FROM walks
    JOIN rules_in_force AS next ON next._customer_id = walks._customer_id AND next.number_product = reached
    WHERE NOT list_contains(visited, reached)
),
ended AS (
    SELECT *, list_contains(visited[:-2], reached) AS in_cycle
    FROM walks
    QUALIFY row_number() OVER (PARTITION BY _customer_id, pack ORDER BY len(visited) DESC) = 1
)
SELECT
    _customer_id,
    pack AS number_product,
    CASE WHEN NOT in_cycle THEN reached END AS final_product,
    CASE WHEN NOT in_cycle THEN len(visited)::INT END AS hops,
    CASE WHEN NOT in_cycle THEN total_factor END AS total_factor,
    in_cycle
FROM ended
