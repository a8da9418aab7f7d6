-- uses: clean_lines
WITH exported AS (
    SELECT
        *,
        regexp_extract(source_file, 'WS_([A-Z][a-z]{2}_[0-9]{4})_Detail\.csv$', 1) AS named,
        try_strptime(named, '%b_%Y')::DATE AS export_month
    FROM clean_lines
    WHERE export_month >= '0001-01-01'
),
versions AS (
    SELECT
        month,
        export_month,
        row_number() OVER (PARTITION BY month ORDER BY export_month)::INT AS version,
        export_month = max(export_month) OVER (PARTITION BY month) AS is_current
    FROM (SELECT DISTINCT month, export_month FROM exported)
)
SELECT
    versions.month, version, billdate, alternatestorecode, versions.export_month,
    count(*) AS n_lines,
    count(DISTINCT (storecode, billseries, billnumber)) FILTER (billnumber IS NOT NULL) AS bills,
    count(DISTINCT customercode) AS customers,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount,
    is_current
FROM versions
JOIN exported ON exported.month = versions.month AND exported.export_month <= versions.export_month
GROUP BY ALL
