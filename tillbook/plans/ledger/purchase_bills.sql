-- uses: accepted_lines
SELECT
    source_file, header_pos, item_order, doc_date,
    party_id AS vendor_id,
    supplier_name,
    doc_number AS bill_number,
    '24' AS source_of_supply,
    '24' AS destination_of_supply,
    adjustment, item_id, rate, quantity,
    'tax_' || slab AS tax_id,
    itc_eligibility, account_id
FROM accepted_lines
WHERE doc_kind = 'bill'
