-- uses: checked_documents, ledger_documents_json
WITH matched AS (
    SELECT
        note.source_file, note.header_pos, note.total,
        invoice.source_file AS invoice_file,
        invoice.header_pos AS invoice_pos,
        invoice.total AS invoice_total,
        (note.doc_date - invoice.doc_date)::INT AS days_after
    FROM checked_documents AS note
    LEFT JOIN ledger_documents_json AS invoice
        ON invoice.doc_kind = 'invoice'
        AND invoice.party_id = note.party_id
        AND invoice.doc_number = replace(note.reference_number, '_', '-')
        AND invoice.doc_date <= note.doc_date
    WHERE note.doc_kind = 'credit_note' AND note.reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY note.source_file, note.header_pos
        ORDER BY invoice.doc_date DESC, invoice.source_file, invoice.header_pos
    ) = 1
)
SELECT *, sum(total) OVER (PARTITION BY invoice_file, invoice_pos) > invoice_total AS over_credited
FROM matched
