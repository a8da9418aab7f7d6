-- uses: marked_lines, first_labels, first_classes
WITH classed AS (
    SELECT
        *,
        is_new AND customercode IS NOT NULL AS named,
        named AND regexp_matches(mislabel, 'Generic|Private') AS generic,
        named AND bool_or(is_new AND acutechronic IS NOT DISTINCT FROM 'Chronic')
            OVER (PARTITION BY month, customercode) AS cohort,
        is_new AND coalesce(acutechronic, 'Acute') = 'Acute' AS acute
    FROM marked_lines
    LEFT JOIN first_labels USING (productcode)
    LEFT JOIN first_classes USING (productcode)
)
SELECT
    billdate, alternatestorecode, storecode, username,
    count(DISTINCT customercode) FILTER (generic) AS newcustgnrccat,
    coalesce(sum(amount) FILTER (generic), 0)::DECIMAL(18, 2) AS newcustgenericsale,
    count(DISTINCT customercode) FILTER (cohort) AS newchroniccust,
    coalesce(sum(amount) FILTER (cohort), 0)::DECIMAL(18, 2) AS newchroniccustsale,
    count(DISTINCT customercode) FILTER (acute AND NOT cohort) AS newacutecust,
    coalesce(sum(amount) FILTER (acute AND NOT cohort), 0)::DECIMAL(18, 2) AS newacutecustsale,
    count(DISTINCT customercode) FILTER (generic AND cohort) AS newchronicgenrccust,
    coalesce(sum(amount) FILTER (generic AND cohort), 0)::DECIMAL(18, 2) AS newchronicgenrccustsale
FROM classed
GROUP BY ALL
