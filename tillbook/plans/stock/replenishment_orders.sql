-- uses: shelf_stock, shelf_policy
WITH shelves AS (
    SELECT storecode, productcode, greatest(coalesce(stock, 0), 0) AS stock, minstock, maxstock
    FROM shelf_policy
    LEFT JOIN shelf_stock USING (storecode, productcode)
)
SELECT *, greatest(minstock, coalesce(maxstock, minstock)) - stock AS order_qty
FROM shelves
WHERE minstock > stock
