-- uses: sale_lines
SELECT
    billdate, alternatestorecode, storecode, username,
    billnumber, productcode, productname, department,
    sum(amount)::DECIMAL(18, 2) AS amount,
    coalesce(sum(basevalue), 0)::DECIMAL(18, 2) AS basevalue,
    coalesce(sum(costofsale), 0)::DECIMAL(18, 2) AS costofsale
FROM sale_lines
WHERE billnumber IS NOT NULL AND productcode IS NOT NULL
    AND productname IS NOT NULL AND department IS NOT NULL
GROUP BY ALL
