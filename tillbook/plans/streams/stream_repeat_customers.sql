-- uses: clean_lines
WITH visits AS (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY alternatestorecode, customercode
            ORDER BY year(billdate) * 12 + month(billdate)
            RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING
        ) > 0 AS is_repeat
    FROM clean_lines
    WHERE billseries = 'SC' AND salesmanname IS NOT NULL AND customercode IS NOT NULL
)
SELECT
    alternatestorecode,
    month,
    count(DISTINCT customercode) AS customers,
    count(DISTINCT customercode) FILTER (is_repeat) AS repeat_customers,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount,
    coalesce(sum(amount) FILTER (is_repeat), 0)::DECIMAL(18, 2) AS repeatsale
FROM visits
GROUP BY ALL
