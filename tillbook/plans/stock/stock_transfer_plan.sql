-- uses: excess_stock, replenishment_orders
-- Both sides queue up unit by unit, and the n-th unit given goes to the n-th unit wanted.
WITH given AS (
    SELECT
        productcode,
        storecode AS from_storecode,
        row_number() OVER (PARTITION BY productcode ORDER BY excessstock DESC, storecode) AS unit
    FROM (
        SELECT *, unnest(range(excessstock))
        FROM excess_stock
        ANTI JOIN replenishment_orders USING (storecode, productcode)
    )
),
wanted AS (
    SELECT
        productcode,
        storecode AS to_storecode,
        row_number() OVER (PARTITION BY productcode ORDER BY order_qty DESC, storecode) AS unit
    FROM (SELECT *, unnest(range(order_qty)) FROM replenishment_orders)
)
SELECT productcode, from_storecode, to_storecode, count(*) AS units
FROM given
JOIN wanted USING (productcode, unit)
GROUP BY ALL
