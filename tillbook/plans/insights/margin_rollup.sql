-- uses: sale_lines
WITH rolled AS (
    SELECT
        (3 - bit_count(grouping(month, alternatestorecode, department)))::INT AS rollup_level,
        month, alternatestorecode, department,
        count(DISTINCT (storecode, billdate, billnumber)) FILTER (billnumber IS NOT NULL) AS bills,
        coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount,
        coalesce(sum(basevalue), 0)::DECIMAL(18, 2) AS basevalue,
        coalesce(sum(costofsale), 0)::DECIMAL(18, 2) AS costofsale
    FROM (SELECT * REPLACE (coalesce(department, '(none)') AS department) FROM sale_lines)
    GROUP BY ROLLUP (month, alternatestorecode, department)
)
SELECT
    *,
    (basevalue - costofsale)::DECIMAL(18, 2) AS margin,
    margin::DOUBLE / nullif(basevalue, 0)::DOUBLE AS margin_rate
FROM rolled
