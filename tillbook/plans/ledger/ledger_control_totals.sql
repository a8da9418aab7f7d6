-- uses: owned_rows
SELECT
    source_file,
    count(*) AS n_rows,
    count(*) FILTER (row_kind = 'header') AS n_documents,
    count(*) FILTER (is_priced) AS n_lines,
    count(*) FILTER (row_kind = 'orphan') AS n_orphans,
    count(*) FILTER (is_priced AND rate IS NULL) AS n_bad_rates,
    coalesce(sum(rate) FILTER (is_priced), 0)::DECIMAL(18, 2) AS line_total,
    last(rate ORDER BY row_pos) FILTER (row_kind = 'footer') AS printed_total,
    (printed_total - line_total)::DECIMAL(18, 2) AS difference
FROM owned_rows
GROUP BY source_file
