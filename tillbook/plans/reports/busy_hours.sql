-- uses: timed_lines
-- Bills and takings of each hour bucket that has lines.
SELECT
    alternatestorecode, billdate, cat,
    count(DISTINCT billnumber) AS billnumber,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
FROM timed_lines
GROUP BY ALL
