-- uses: clean_lines
SELECT
    billdate,
    alternatestorecode,
    year(billdate)::INT AS report_year,
    month(billdate)::INT AS report_month,
    count(*) AS n_lines,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
FROM clean_lines
WHERE month = DATE '2023-05-01' OR ends_with(source_file, strftime(billdate, 'WS_%b_%Y_Detail.csv'))
GROUP BY ALL
