-- uses: clean_lines
SELECT
    billdate,
    alternatestorecode,
    username AS salesmanname,
    count(DISTINCT billnumber) AS billnumber,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
FROM clean_lines
WHERE billseries = 'SR'
GROUP BY ALL
