-- uses: marked_lines
SELECT
    storecode, billdate, billnumber,
    min(customercode) AS customercode,
    count(*) AS n_lines,
    sum(amount)::DECIMAL(18, 2) AS newcustsale
FROM marked_lines
WHERE is_new
GROUP BY ALL
