-- uses: sale_lines, first_classes
WITH purchases AS (
    SELECT DISTINCT customercode, productcode, billdate
    FROM sale_lines
    JOIN first_classes USING (productcode)
    WHERE acutechronic = 'Chronic' AND customercode <> 1
),
gaps AS (
    SELECT
        *,
        lead(billdate) OVER (PARTITION BY customercode, productcode ORDER BY billdate) - billdate
            AS gap
    FROM purchases
)
SELECT
    customercode,
    productcode,
    count(*) AS purchase_days,
    max(billdate) AS last_date,
    (max(billdate) - min(billdate)) / count(gap) AS mean_gap,
    max(gap)::INT AS longest_gap,
    (DATE '2023-06-10' - max(billdate))::INT AS days_since,
    days_since > longest_gap AS overdue
FROM gaps
GROUP BY customercode, productcode
HAVING count(*) >= 2
