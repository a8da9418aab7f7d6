-- uses: sale_lines, shelf_stock, shelf_policy
WITH sold AS (
    SELECT
        storecode,
        productcode,
        coalesce(sum(quantity), 0)::BIGINT AS sold_qty,
        sum(amount)::DECIMAL(18, 2) AS sold_amount,
        max(billdate) AS last_sold
    FROM sale_lines
    WHERE productcode IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM sold
FULL JOIN shelf_stock USING (storecode, productcode)
FULL JOIN shelf_policy USING (storecode, productcode)
