-- uses: new_customer_sales, offer_sales, category_sales, chronic_cohort_sales
WITH totals AS (
    SELECT
        billdate, alternatestorecode, storecode, username,
        sum(amount)::DECIMAL(18, 2) AS amount,
        count(DISTINCT billnumber) AS billnumber,
        coalesce(sum(units), 0)::BIGINT AS quantity
    FROM offer_lines
    GROUP BY ALL
)
SELECT *
FROM totals
NATURAL JOIN (SELECT * EXCLUDE (amount, newcustomers) FROM new_customer_sales)
NATURAL JOIN (SELECT * EXCLUDE (qty) FROM offer_sales)
NATURAL JOIN category_sales
NATURAL JOIN chronic_cohort_sales
