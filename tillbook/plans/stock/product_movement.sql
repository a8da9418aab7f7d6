-- uses: typed_lines
WITH monthly AS (
    SELECT alternatestorecode, productcode, month(billdate) AS month, sum(quantity)::BIGINT AS units
    FROM typed_lines
    WHERE billseries = 'SC'
        AND productcode IS NOT NULL
        AND billdate BETWEEN DATE '2023-02-01' AND DATE '2023-05-31'
        AND alternatestorecode <> 1
        AND quantity > 0
    GROUP BY ALL
)
SELECT
    alternatestorecode,
    productcode,
    max(units) FILTER (month = 2) AS qty_m1,
    max(units) FILTER (month = 3) AS qty_m2,
    max(units) FILTER (month = 4) AS qty_m3,
    max(units) FILTER (month = 5) AS qty_m4,
    count(*)::INT AS l4m_freq,
    round(avg(units), 2)::DECIMAL(18, 2) AS avg_qty,
    'Moving' AS nm_category
FROM monthly
GROUP BY ALL
