-- uses: accepted_lines
SELECT
    source_file, header_pos, item_order, doc_date,
    party_id AS customer_id,
    doc_number AS creditnote_number,
    false AS is_draft,
    false AS is_inclusive_tax,
    reference_number,
    adjustment,
    tax_type AS reference_invoice_type,
    'sales_return' AS gst_reason,
    'adjustment' AS adjustment_description,
    item_id, rate, quantity
FROM accepted_lines
WHERE doc_kind = 'credit_note'
