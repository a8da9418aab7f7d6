-- uses: sale_lines
WITH products AS (
    SELECT alternatestorecode, productcode, sum(amount)::DECIMAL(18, 2) AS amount
    FROM sale_lines
    WHERE productcode IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER ranked::INT AS sales_rank,
    (sum(amount) OVER ranked - amount)::DECIMAL(18, 2) AS amount_before,
    CASE
        WHEN amount_before < 0.80 * sum(amount) OVER store THEN 'A'
        WHEN amount_before < 0.95 * sum(amount) OVER store THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM products
WINDOW
    store AS (PARTITION BY alternatestorecode),
    ranked AS (PARTITION BY alternatestorecode ORDER BY amount DESC, productcode)
