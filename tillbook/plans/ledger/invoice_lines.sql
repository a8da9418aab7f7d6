-- uses: accepted_lines
-- The lines of accepted invoices of any layout.
SELECT
    layout, source_file, header_pos, item_order, doc_date,
    party_id AS customer_id,
    doc_number AS invoice_number,
    '24' AS source_of_supply,
    adjustment,
    false AS is_inclusive_tax,
    item_id, rate, quantity
FROM accepted_lines
WHERE doc_kind = 'invoice'
