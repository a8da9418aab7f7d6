-- uses: checked_documents, post_documents
-- The answers are those of the rehearsing sender.
WITH written AS (
    SELECT
        source_file,
        header_pos,
        any_value(entry_name) FILTER (row_kind = 'header') AS party,
        list((if(is_service, NULL, entry_name), rate) ORDER BY row_pos) FILTER (is_priced) AS lines
    FROM owned_rows
    GROUP BY ALL
),
versions AS (
    SELECT
        answered.*, party, doc_date, adjustment, lines, total,
        row_number() OVER (ORDER BY source_file, header_pos) AS place
    FROM post_documents AS answered
    JOIN checked_documents USING (source_file, header_pos)
    JOIN written USING (source_file, header_pos)
),
created AS (
    SELECT * FROM versions
    WHERE ok
    QUALIFY place = min(place) OVER (PARTITION BY doc_kind, party, doc_number)
)
SELECT
    own.source_file, own.header_pos, own.doc_kind, own.doc_number, own.total,
    CASE
        WHEN created.place IS NULL THEN 'refused'
        WHEN created.place = own.place THEN 'created'
        WHEN own.doc_date = created.doc_date AND own.adjustment = created.adjustment
            AND own.lines IS NOT DISTINCT FROM created.lines THEN 'unchanged'
        ELSE 'amended'
    END AS action,
    if(created.place < own.place, NULL, own.http_status) AS http_status,
    created.source_file AS created_file,
    created.header_pos AS created_pos,
    (own.total - created.total)::DECIMAL(18, 2) AS difference
FROM versions AS own
LEFT JOIN created
    ON created.doc_kind = own.doc_kind AND created.party = own.party
    AND created.doc_number = own.doc_number AND created.place <= own.place
