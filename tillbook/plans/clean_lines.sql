-- uses: typed_lines
-- The sale and return lines that reports count.
SELECT
    *,
    date_trunc('month', billdate)::DATE AS month,
    coalesce(salesmanname, '0') AS username
FROM typed_lines
WHERE storecode IS NOT NULL
    AND alternatestorecode IS NOT NULL
    AND billdate IS NOT NULL
    AND billseries IN ('SC', 'SR')
