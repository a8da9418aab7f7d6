-- uses: sale_lines
WITH firsts AS (
    SELECT customercode, alternatestorecode AS first_store, month AS cohort_month
    FROM sale_lines
    WHERE customercode <> 1
    QUALIFY row_number() OVER (PARTITION BY customercode ORDER BY billdate, alternatestorecode) = 1
),
sizes AS (
    SELECT first_store, cohort_month, count(*) AS cohort_size FROM firsts GROUP BY ALL
),
activity AS (
    SELECT
        first_store,
        cohort_month,
        date_diff('month', cohort_month, month)::INT AS months_since,
        count(DISTINCT customercode) AS customers,
        sum(amount)::DECIMAL(18, 2) AS amount
    FROM sale_lines
    JOIN firsts USING (customercode)
    GROUP BY ALL
)
SELECT *, customers / cohort_size AS retention FROM activity NATURAL JOIN sizes
