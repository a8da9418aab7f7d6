-- uses: accepted_lines
SELECT
    source_file, header_pos, item_order, doc_date,
    party_id AS vendor_id,
    doc_number AS vendor_credit_number,
    false AS tax_override,
    reference_number AS gst_no,
    false AS is_inclusive_tax,
    'registered' AS reference_invoice_type,
    reference_number, item_id, rate, quantity,
    'tax_' || slab AS tax_id,
    itc_eligibility
FROM accepted_lines
WHERE doc_kind = 'vendor_credit'
