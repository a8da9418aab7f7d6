-- Stocking levels per counter and product, from the pair's first row.
SELECT storecode, productcode, minstock, maxstock
FROM stock_policy
WHERE storecode IS NOT NULL AND productcode IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY storecode, productcode ORDER BY row_pos) = 1
