-- The 17 buckets of the day.
SELECT 'Before 8' AS cat, 1 AS cat_order, 0 AS first_hour, 7 AS last_hour
UNION ALL
SELECT h || '-' || (h + 1) || ' hr', (h - 6)::INT, h, h FROM range(8, 23) AS hours(h)
UNION ALL
SELECT 'After 23', 17, 23, 23
