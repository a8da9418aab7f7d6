-- uses: shelf_stock, shelf_policy
SELECT
    *,
    CASE WHEN stock > 2 * maxstock THEN stock - 2 * maxstock END AS excessstock,
    CASE WHEN minstock IS NULL THEN 'Non-MinMax' ELSE 'MinMax' END AS mm_category
FROM shelf_stock
LEFT JOIN shelf_policy USING (storecode, productcode)
