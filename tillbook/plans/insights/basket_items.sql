-- uses: sale_lines
-- The distinct products of each numbered bill.
SELECT DISTINCT
    dense_rank() OVER (ORDER BY storecode, billdate, billnumber) AS basket, productcode AS product
FROM sale_lines
WHERE billnumber IS NOT NULL AND productcode IS NOT NULL
