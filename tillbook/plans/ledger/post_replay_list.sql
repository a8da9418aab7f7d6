-- uses: posting_failures, checked_documents, post_documents
SELECT
    listed.doc_kind,
    listed.doc_number,
    count(ok) AS n_sent,
    count(*) FILTER (ok) AS n_accepted,
    coalesce(sum(total) FILTER (ok), 0)::DECIMAL(18, 2) AS accepted_total,
    count(reason) AS n_rejected,
    CASE n_sent + n_rejected
        WHEN 0 THEN 'not_found'
        WHEN n_accepted THEN 'posted'
        ELSE 'failed'
    END AS outcome
FROM posting_failures AS listed
LEFT JOIN checked_documents USING (doc_kind, doc_number)
LEFT JOIN post_documents USING (source_file, header_pos)
GROUP BY listed.doc_kind, listed.doc_number
