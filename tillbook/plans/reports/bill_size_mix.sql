-- uses: listed_lines
WITH totalled AS (
    SELECT
        *,
        sum(amount) OVER (
            PARTITION BY billdate, alternatestorecode, storecode, username, billnumber
        ) AS total
    FROM listed_lines
)
SELECT
    billdate, alternatestorecode, username,
    coalesce(sum(amount) FILTER (NOT on_policy), 0)::DECIMAL(18, 2) AS nonminmaxsale,
    coalesce(sum(amount) FILTER (is_vitamin), 0)::DECIMAL(18, 2) AS mvsale,
    coalesce(sum(qty) FILTER (is_vitamin), 0)::DECIMAL(18, 4) AS mvqty,
    count(DISTINCT billnumber) FILTER (total < 150) AS less150bill,
    count(DISTINCT billnumber) FILTER (total > 150 AND total <= 300) AS less300bill,
    count(DISTINCT billnumber) FILTER (total > 300 AND total < 500) AS less500bill,
    count(DISTINCT billnumber) FILTER (total > 500) AS gret500bill
FROM totalled
GROUP BY ALL
