-- uses: clean_bill_headers
WITH dated AS (
    SELECT
        storecode,
        billdate,
        newcustomertype IS NOT DISTINCT FROM 'NEW' AS is_marked,
        CASE WHEN customercode <> 1 THEN min(billdate) OVER (PARTITION BY customercode) END AS since
    FROM clean_bill_headers
)
SELECT
    storecode,
    date_trunc('month', billdate)::DATE AS month,
    count(*) AS bills,
    count(*) FILTER (is_marked) AS marked,
    count(*) FILTER (is_marked AND since IS NULL) AS anonymous,
    count(*) FILTER (is_marked AND billdate = since) AS confirmed,
    count(*) FILTER (is_marked AND billdate > since) AS seen_before,
    count(*) FILTER (NOT is_marked AND billdate = since) AS unmarked_first
FROM dated
GROUP BY ALL
