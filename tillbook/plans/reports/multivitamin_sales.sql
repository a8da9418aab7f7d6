-- uses: listed_lines
SELECT
    billdate, alternatestorecode, storecode, username,
    coalesce(sum(amount) FILTER (is_vitamin), 0)::DECIMAL(18, 2) AS mvsale,
    coalesce(sum(qty) FILTER (is_vitamin), 0)::DECIMAL(18, 4) AS mvqty
FROM listed_lines
GROUP BY ALL
