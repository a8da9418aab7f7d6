-- uses: post_documents
WITH tried AS (
    SELECT
        source_file, header_pos, doc_kind, doc_number,
        post_documents.http_status AS answer,
        count(DISTINCT attempt_id) AS earlier_attempts,
        count(*) FILTER (posting_log.http_status BETWEEN 200 AND 299) > 0 AS accepted
    FROM post_documents
    LEFT JOIN posting_log USING (doc_kind, doc_number)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (answer, accepted),
    if(accepted, 'skipped', 'sent') AS action,
    if(accepted, NULL, answer) AS http_status
FROM tried
