-- uses: typed_lines
WITH first_copies AS (
    SELECT * EXCLUDE (row_pos), min(row_pos) AS row_pos FROM sales_detail GROUP BY ALL
)
SELECT
    source_file,
    CASE
        WHEN raw.storecode IS NULL OR coalesce(raw.alternatestorecode, '') = '' THEN 'missing_store'
        WHEN raw.alternatestorecode = 'MKWS' THEN 'excluded_store'
        WHEN typed.alternatestorecode IS NULL THEN 'bad_store'
        WHEN coalesce(raw.billseries, '') NOT IN ('SC', 'SR') THEN 'other_series'
        WHEN typed.billdate IS NULL THEN 'bad_date'
        ELSE 'kept'
    END AS verdict,
    count(*) AS n_rows,
    coalesce(sum(raw.amount), 0)::DECIMAL(18, 2) AS amount,
    count(*) - count(typed.billtime) AS n_bad_times,
    count(*) - count(first_copies.row_pos) AS n_repeats
FROM sales_detail AS raw
JOIN typed_lines AS typed USING (source_file, row_pos)
LEFT JOIN first_copies USING (source_file, row_pos)
GROUP BY ALL
