-- uses: typed_lines, clean_bill_headers
WITH bills AS (
    SELECT
        storecode, billdate, billnumber,
        count(*) AS n_lines,
        coalesce(sum(amount), 0)::DECIMAL(18, 2) AS line_amount
    FROM typed_lines
    WHERE billseries = 'SC'
        AND storecode IS NOT NULL AND billdate IS NOT NULL AND billnumber IS NOT NULL
    GROUP BY ALL
)
SELECT
    storecode, billdate, billnumber,
    coalesce(n_lines, 0) AS n_lines,
    line_amount,
    amount AS header_amount,
    (amount - line_amount)::DECIMAL(18, 2) AS difference,
    CASE
        WHEN amount IS NULL THEN 'no_header'
        WHEN line_amount IS NULL THEN 'no_lines'
        WHEN amount = line_amount THEN 'matched'
        ELSE 'amount_differs'
    END AS outcome
FROM bills
FULL JOIN clean_bill_headers USING (storecode, billdate, billnumber)
