-- uses: checked_documents
WITH days AS (
    SELECT
        party_kind, party_id, doc_date,
        count(*) AS n_documents,
        sum(if(doc_kind IN ('invoice', 'bill'), total, 0))::DECIMAL(18, 2) AS charged,
        sum(if(doc_kind IN ('invoice', 'bill'), 0, total))::DECIMAL(18, 2) AS credited
    FROM checked_documents
    WHERE reason IS NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(charged - credited) OVER (PARTITION BY party_kind, party_id ORDER BY doc_date)
        ::DECIMAL(18, 2) AS balance
FROM days
