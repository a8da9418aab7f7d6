-- uses: basket_items
WITH RECURSIVE everything AS (
    SELECT count(DISTINCT basket) AS n FROM basket_items
),
items AS (
    SELECT basket, product, count(*) OVER (PARTITION BY product) AS support, n
    FROM basket_items, everything
    QUALIFY support >= 3 AND support * 2000 >= n
),
sets AS (
    SELECT basket, [product] AS members, support AS baskets, support::DOUBLE AS by_chance FROM items
    UNION ALL
    SELECT
        basket,
        list_append(members, product),
        count(*) OVER (PARTITION BY members, product) AS together,
        by_chance * support / n
    FROM sets
    JOIN items USING (basket)
    WHERE product > members[-1] AND len(members) < 4
    QUALIFY together >= 3 AND together * 2000 >= n
)
SELECT DISTINCT
    array_to_string(members, ',') AS products,
    len(members)::INT AS set_size,
    baskets,
    baskets / by_chance AS lift
FROM sets
WHERE len(members) >= 2
