-- uses: voucher_rows
SELECT
    source_file,
    vch_no,
    count(*) AS n_rows,
    list(particulars ORDER BY row_pos) AS particulars,
    list(vch_type ORDER BY row_pos) AS vch_type,
    list(debit ORDER BY row_pos) AS debit,
    list(credit ORDER BY row_pos) AS credit,
    list(vch_date ORDER BY row_pos) AS vch_date
FROM voucher_rows
GROUP BY ALL
