SELECT
    doc_kind,
    date_trunc('hour', attempted_at) AS hour_start,
    count(*) AS attempts,
    count(*) FILTER (http_status BETWEEN 200 AND 299) AS succeeded,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) - count(http_status) AS no_reply,
    attempts - succeeded - throttled - no_reply AS other_failures
FROM (SELECT DISTINCT * FROM posting_log)
GROUP BY 1, 2
