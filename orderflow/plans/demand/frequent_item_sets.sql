-- uses: purchases
WITH RECURSIVE contents AS (
    SELECT DISTINCT header_id, item_code, count(DISTINCT header_id) OVER () AS baskets FROM purchases
), found(header_id, items, baskets) AS (
    SELECT DISTINCT header_id, []::VARCHAR[], baskets FROM contents
    UNION ALL
    SELECT header_id, list_append(items, item_code), c.baskets
    FROM found
    JOIN contents c USING (header_id)
    WHERE len(items) = 0 OR item_code > items[-1]
    QUALIFY 1000 * count(*) OVER (PARTITION BY items, item_code) >= greatest(5000, c.baskets)
)
SELECT array_to_string(items, ', ') AS item_set, len(items)::INT AS set_size, count(*) AS basket_count,
    count(*) / baskets AS support
FROM found
WHERE len(items) > 1
GROUP BY items, baskets
