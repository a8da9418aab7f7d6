-- uses: busy_hours, hour_buckets
WITH store_days AS (
    SELECT alternatestorecode, unnest((SELECT list(DISTINCT billdate) FROM busy_hours)) AS billdate
    FROM (SELECT DISTINCT alternatestorecode FROM busy_hours)
)
SELECT
    alternatestorecode, billdate, cat, cat_order,
    coalesce(billnumber, 0) AS billnumber,
    coalesce(amount, 0)::DECIMAL(18, 2) AS amount
FROM (SELECT *, unnest(range(1, 18))::INT AS cat_order FROM store_days)
JOIN hour_buckets USING (cat_order)
LEFT JOIN busy_hours USING (alternatestorecode, billdate, cat)
