-- uses: basket_items
WITH RECURSIVE links AS (
    SELECT one.product, other.product AS neighbour, count(*) AS weight
    FROM basket_items AS one
    JOIN basket_items AS other ON one.basket = other.basket AND one.product <> other.product
    GROUP BY ALL
    HAVING count(*) >= 2
),
products AS (
    SELECT product, count(*) AS neighbours, sum(weight) AS strength, count(*) OVER () AS n
    FROM links
    GROUP BY product
),
scores AS (
    SELECT 0 AS step, product, 1 / n AS score FROM products
    UNION ALL
    SELECT step + 1, neighbour, 0.15 / n + 0.85 * sum(score * weight / strength)
    FROM scores
    JOIN links USING (product)
    JOIN products USING (product)
    WHERE step < 20
    GROUP BY step, neighbour, n
)
SELECT product AS productcode, neighbours, score
FROM scores
JOIN products USING (product)
WHERE step = 20
