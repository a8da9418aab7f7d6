-- uses: ledger_documents_json
WITH held AS (
    SELECT doc_kind, doc_number, count(*) AS copies, sum(total) AS value
    FROM ledger_documents_json
    WHERE doc_number IS NOT NULL
    GROUP BY ALL
),
booked AS (
    SELECT doc_kind, doc_number, count(DISTINCT attempt_id) AS successes
    FROM posting_log
    WHERE doc_number IS NOT NULL AND http_status BETWEEN 200 AND 299
    GROUP BY ALL
)
SELECT
    doc_kind,
    doc_number,
    coalesce(copies, 0) AS n_documents,
    coalesce(successes, 0) AS n_postings,
    value::DECIMAL(18, 2) AS total,
    CASE
        WHEN n_documents = 0 THEN 'not_in_ledgers'
        WHEN n_postings = 0 THEN 'not_posted'
        WHEN n_postings > n_documents THEN 'posted_too_often'
        WHEN n_postings < n_documents THEN 'partly_posted'
        ELSE 'agreed'
    END AS outcome
FROM held
FULL JOIN booked USING (doc_kind, doc_number)
