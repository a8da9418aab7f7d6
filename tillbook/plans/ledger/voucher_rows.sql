-- Register rows below the opening balance, each with the nearest voucher number at or above it.
WITH entries AS (
    SELECT * FROM voucher_sheets QUALIFY row_pos > min(row_pos) OVER (PARTITION BY source_file)
)
SELECT entries.* REPLACE (numbered.vch_no AS vch_no)
FROM entries
ASOF JOIN (SELECT * FROM entries WHERE vch_no <> '') AS numbered
    ON entries.source_file = numbered.source_file AND entries.row_pos >= numbered.row_pos
