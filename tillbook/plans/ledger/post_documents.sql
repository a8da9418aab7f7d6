-- uses: ledger_documents_json
-- The answers are those of the rehearsing sender.
SELECT
    source_file, header_pos, doc_kind, doc_number,
    CASE
        WHEN doc_number IS NULL OR n_lines = 0 THEN 400
        WHEN total <= 0 THEN 422
        ELSE 201
    END AS http_status,
    http_status = 201 AS ok
FROM ledger_documents_json
