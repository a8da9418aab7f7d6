-- uses: checked_documents
SELECT source_file, header_pos, doc_kind, doc_number, doc_date, party_id, n_lines, total
FROM checked_documents
WHERE reason IS NULL
