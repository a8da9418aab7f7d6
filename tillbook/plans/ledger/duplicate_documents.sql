-- uses: ledger_documents_json
SELECT
    doc_kind, party_id, doc_number,
    count(*) AS copies,
    count(DISTINCT source_file) AS n_files,
    min(source_file) AS first_file,
    first(header_pos ORDER BY source_file, header_pos) AS first_pos,
    min(total) AS min_total,
    max(total) AS max_total,
    count(DISTINCT (doc_date, n_lines, total)) > 1 AS conflicting
FROM ledger_documents_json
WHERE doc_number IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
