SELECT
    doc_kind,
    doc_number,
    count(*) AS attempts,
    min(attempted_at) AS first_attempt,
    max(attempted_at) AS last_attempt,
    last(http_status ORDER BY attempted_at, attempt_id) AS last_status,
    last(response_body ORDER BY attempted_at, attempt_id) AS last_body
FROM (SELECT DISTINCT * FROM posting_log)
WHERE doc_number IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (http_status BETWEEN 200 AND 299) = 0
