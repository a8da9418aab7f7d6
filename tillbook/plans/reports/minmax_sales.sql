-- uses: listed_lines
SELECT
    month,
    storecode,
    sum(amount)::DECIMAL(18, 2) AS amount,
    coalesce(sum(amount) FILTER (on_policy), 0)::DECIMAL(18, 2) AS minmaxsale,
    coalesce(sum(amount) FILTER (NOT on_policy), 0)::DECIMAL(18, 2) AS nonminmaxsale
FROM listed_lines
GROUP BY ALL
