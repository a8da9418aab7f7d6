-- uses: ledger_documents_json
SELECT * FROM ledger_documents_json
