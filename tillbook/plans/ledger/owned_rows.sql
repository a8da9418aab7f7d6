-- uses: layout_cells
-- Every row of a known layout with its kind, its header, its name and its rate.
WITH kinds AS (
    SELECT
        *,
        CASE
            WHEN layout IN ('credit_a', 'credit_c', 'debit_a')
                AND row_pos = min(row_pos) OVER (PARTITION BY source_file) THEN 'caption'
            WHEN len([cell FOR cell IN cells IF cell <> '']) = 0 THEN 'blank'
            WHEN layout = 'service_flat' OR cells[marker_at + 1] <> '' THEN 'header'
            WHEN cells[2] = 'Grand Total' THEN 'footer'
            ELSE 'line'
        END AS shape
    FROM ledger_rows
    JOIN layout_cells ON starts_with(source_file, layout || '/')
),
owners AS (
    SELECT
        *,
        max(row_pos) FILTER (shape = 'header') OVER (PARTITION BY source_file ORDER BY row_pos)
            AS above,
        CASE
            WHEN layout = 'service_lines' AND shape = 'header' THEN cells[10]
            ELSE cells[rate_at + 1]
        END AS rate_text
    FROM kinds
)
SELECT
    *,
    CASE WHEN shape = 'line' AND above IS NULL THEN 'orphan' ELSE shape END AS row_kind,
    CASE WHEN shape IN ('header', 'line') THEN above END AS header_pos,
    starts_with(layout, 'service') AS is_service,
    row_kind = 'line' OR (row_kind = 'header' AND is_service) AS is_priced,
    nullif(cells[2], '') AS entry_name,
    if(doc_kind IN ('invoice', 'credit_note'), 'customer', 'vendor') AS party_kind,
    CASE
        WHEN regexp_full_match(rate_text, '-?[0-9]{1,14}(\.[0-9]{1,2})?')
            THEN rate_text::DECIMAL(18, 2)
    END AS rate
FROM owners
