-- uses: marked_lines
SELECT
    billdate, alternatestorecode, storecode, username,
    sum(amount)::DECIMAL(18, 2) AS amount,
    count(DISTINCT billnumber) FILTER (is_new) AS newcustbill,
    count(DISTINCT customercode) FILTER (is_new) AS newcustomers,
    coalesce(sum(amount) FILTER (is_new), 0)::DECIMAL(18, 2) AS newcustsale
FROM marked_lines
GROUP BY ALL
