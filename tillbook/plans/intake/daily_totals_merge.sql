-- uses: clean_lines
SELECT
    billdate,
    alternatestorecode,
    productcode,
    count(*) AS n_lines,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount,
    count(DISTINCT source_file) AS n_files
FROM clean_lines
WHERE productcode IS NOT NULL
GROUP BY ALL
