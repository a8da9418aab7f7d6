-- uses: sale_lines
SELECT
    today.alternatestorecode,
    today.billdate,
    (sum(amount) FILTER (line.billdate = today.billdate))::DECIMAL(18, 2) AS amount,
    (sum(amount) FILTER (today.billdate - line.billdate < 7))::DECIMAL(18, 2) AS amount_7d,
    (sum(amount) FILTER (line.month = today.month))::DECIMAL(18, 2) AS amount_mtd,
    count(DISTINCT customercode)
        FILTER (today.billdate - line.billdate < 28 AND customercode <> 1) AS customers_28d
FROM (SELECT DISTINCT alternatestorecode, billdate, month FROM sale_lines) AS today
JOIN sale_lines AS line
    ON line.alternatestorecode = today.alternatestorecode
    AND line.billdate BETWEEN today.billdate - 30 AND today.billdate
GROUP BY ALL
