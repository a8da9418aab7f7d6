-- uses: typed_headers
WITH numbers AS (
    SELECT DISTINCT
        storecode,
        billseries,
        year(billdate - INTERVAL 3 MONTH)::INT AS fiscal_year,
        try_cast(billnumber AS BIGINT) AS number
    FROM typed_headers
    WHERE storecode IS NOT NULL
        AND billseries IN ('SC', 'SR')
        AND billdate IS NOT NULL
        AND regexp_full_match(billnumber, '[0-9]{1,18}')
)
SELECT
    storecode, billseries, fiscal_year,
    number + 1 AS gap_start,
    lead(number) OVER series - 1 AS gap_end,
    lead(number) OVER series - number - 1 AS n_missing
FROM numbers
WINDOW series AS (PARTITION BY storecode, billseries, fiscal_year ORDER BY number)
QUALIFY n_missing > 0
