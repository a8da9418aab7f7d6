-- uses: voucher_rows
SELECT
    source_file,
    vch_no,
    min(row_pos) AS first_pos,
    count(*) AS n_rows,
    coalesce(sum(debit), 0)::DECIMAL(18, 2) AS debit,
    coalesce(sum(credit), 0)::DECIMAL(18, 2) AS credit,
    sum(coalesce(debit, 0) - coalesce(credit, 0))::DECIMAL(18, 2) AS difference
FROM voucher_rows
GROUP BY ALL
HAVING difference <> 0
