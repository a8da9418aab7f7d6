-- uses: timed_lines
WITH moments AS (
    SELECT storecode, salesmanname, billdate + billtime AS billed_at, amount
    FROM timed_lines
    WHERE salesmanname IS NOT NULL
),
starts AS (
    SELECT DISTINCT storecode, salesmanname, billed_at AS started_at
    FROM moments AS own
    WHERE NOT EXISTS (
        FROM moments AS earlier
        WHERE earlier.storecode = own.storecode
            AND earlier.salesmanname = own.salesmanname
            AND earlier.billed_at < own.billed_at
            AND earlier.billed_at >= own.billed_at - INTERVAL 60 MINUTE
    )
)
SELECT
    starts.*,
    max(billed_at) AS ended_at,
    count(*) AS n_lines,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
FROM moments
ASOF JOIN starts
    ON moments.storecode = starts.storecode
    AND moments.salesmanname = starts.salesmanname
    AND billed_at >= started_at
GROUP BY ALL
