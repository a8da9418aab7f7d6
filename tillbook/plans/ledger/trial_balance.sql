WITH entries AS (
    SELECT * FROM voucher_sheets QUALIFY row_pos > min(row_pos) OVER (PARTITION BY source_file)
),
movements AS (
    SELECT
        nullif(entries.particulars, '') AS account,
        date_trunc('month', head.vch_date)::DATE AS month,
        count(*) AS n_rows,
        coalesce(sum(entries.debit), 0)::DECIMAL(18, 2) AS debit,
        coalesce(sum(entries.credit), 0)::DECIMAL(18, 2) AS credit
    FROM entries
    ASOF JOIN (SELECT * FROM entries WHERE vch_no <> '') AS head
        ON entries.source_file = head.source_file AND entries.row_pos >= head.row_pos
    WHERE coalesce(entries.debit, entries.credit) IS NOT NULL
    GROUP BY ALL
)
SELECT
    account, month, n_rows,
    (sum(debit - credit) OVER so_far - debit + credit)::DECIMAL(18, 2) AS opening,
    debit, credit,
    (sum(debit - credit) OVER so_far)::DECIMAL(18, 2) AS closing
FROM movements
WINDOW so_far AS (PARTITION BY account ORDER BY month NULLS LAST)
