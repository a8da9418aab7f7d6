-- uses: repeat_lines, first_classes
WITH bought AS (
    SELECT DISTINCT
        alternatestorecode, customercode, month, coalesce(acutechronic, 'Acute') AS class
    FROM clean_lines
    LEFT JOIN first_classes USING (productcode)
    WHERE billseries = 'SC' AND salesmanname IS NOT NULL
),
classed AS (
    SELECT
        line.*,
        coalesce(listed.acutechronic, 'Acute') AS acutechronic,
        EXISTS (
            FROM bought
            WHERE bought.alternatestorecode = line.alternatestorecode
                AND bought.customercode = line.customercode
                AND bought.class = coalesce(listed.acutechronic, 'Acute')
                AND date_diff('month', bought.month, line.month) BETWEEN 1 AND 3
        ) AS is_refill
    FROM repeat_lines AS line
    LEFT JOIN first_classes AS listed USING (productcode)
    WHERE exports = 'all'
)
SELECT
    billdate, alternatestorecode, username, month, acutechronic,
    count(DISTINCT customercode) AS customers,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount,
    count(DISTINCT customercode) FILTER (is_repeat) AS repeat_customers,
    coalesce(sum(amount) FILTER (is_repeat), 0)::DECIMAL(18, 2) AS repeatsale,
    count(DISTINCT customercode) FILTER (is_refill) AS refill_customers,
    coalesce(sum(amount) FILTER (is_refill), 0)::DECIMAL(18, 2) AS refillsale
FROM classed
GROUP BY ALL
