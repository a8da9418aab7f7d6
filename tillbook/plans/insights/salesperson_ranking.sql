-- uses: sale_lines, first_labels
WITH people AS (
    SELECT
        month, alternatestorecode, username,
        sum(amount)::DECIMAL(18, 2) AS amount,
        coalesce(sum(amount) FILTER (regexp_matches(mislabel, 'Generic|Private')), 0)
            ::DECIMAL(18, 2) AS gensale
    FROM sale_lines
    LEFT JOIN first_labels USING (productcode)
    WHERE salesmanname IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    gensale::DOUBLE / amount::DOUBLE AS generic_share,
    rank() OVER (PARTITION BY month, alternatestorecode ORDER BY amount DESC)::INT AS store_rank,
    rank() OVER (PARTITION BY month ORDER BY amount DESC)::INT AS chain_rank
FROM people
