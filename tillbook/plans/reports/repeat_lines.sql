-- uses: clean_lines
-- The lines of months with a full history, and whether their customer is a repeat. Worked out once
-- from all exports and once from those of February to May 2023.
WITH visit_lines AS (
    SELECT *
    FROM clean_lines, (VALUES ('all'), ('as_of')) AS choices(exports)
    WHERE billseries = 'SC' AND salesmanname IS NOT NULL AND customercode IS NOT NULL
        AND (
            exports = 'all' OR regexp_matches(source_file, 'WS_(Feb|Mar|Apr|May)_2023_Detail\.csv$')
        )
)
SELECT
    *,
    EXISTS (
        FROM visit_lines AS earlier
        WHERE earlier.exports = line.exports
            AND earlier.alternatestorecode = line.alternatestorecode
            AND earlier.customercode = line.customercode
            AND date_diff('month', earlier.month, line.month) BETWEEN 1 AND 3
    ) AS is_repeat
FROM visit_lines AS line
WHERE 3 = (
    SELECT count(DISTINCT earlier.month)
    FROM visit_lines AS earlier
    WHERE earlier.exports = line.exports
        AND date_diff('month', earlier.month, line.month) BETWEEN 1 AND 3
)
