-- uses: owned_rows, current_masters
WITH used AS (
    SELECT party_kind AS master_kind, entry_name, source_file
    FROM owned_rows
    WHERE row_kind = 'header'
    UNION ALL
    SELECT 'tax_type', entry_name, source_file
    FROM owned_rows
    WHERE row_kind = 'header' AND layout IN ('credit_a', 'credit_c')
    UNION ALL
    SELECT 'item', entry_name, source_file
    FROM owned_rows
    WHERE row_kind = 'line' AND NOT is_service
)
SELECT master_kind, entry_name, count(*) AS n_rows, count(DISTINCT source_file) AS n_files
FROM used
ANTI JOIN current_masters USING (master_kind, entry_name)
WHERE entry_name IS NOT NULL
GROUP BY ALL
