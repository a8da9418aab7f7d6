-- uses: ledger_sync
-- Lines pair up in order: equal ones, then those with the same item, then those with the same rate.
WITH amended AS (
    SELECT * FROM ledger_sync WHERE action = 'amended'
),
sides AS (
    SELECT source_file, header_pos, 'edited' AS side, source_file AS file, header_pos AS pos
    FROM amended
    UNION ALL
    SELECT source_file, header_pos, 'created', created_file, created_pos FROM amended
),
lines AS (
    SELECT
        sides.source_file, sides.header_pos, side, if(is_service, NULL, entry_name) AS item, rate,
        row_number() OVER (PARTITION BY sides.source_file, sides.header_pos, side ORDER BY row_pos)
            ::INTEGER AS line
    FROM sides
    JOIN owned_rows ON owned_rows.source_file = file AND owned_rows.header_pos = pos AND is_priced
),
unequal AS (
    SELECT * EXCLUDE (turn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY source_file, header_pos, side, item, rate ORDER BY line
        ) AS turn FROM lines
    )
    QUALIFY count(*) OVER (PARTITION BY source_file, header_pos, item, rate, turn) = 1
),
by_item AS (
    SELECT *, count(*) OVER (PARTITION BY source_file, header_pos, item, turn) = 2 AS paired FROM (
        SELECT *, row_number() OVER (
            PARTITION BY source_file, header_pos, side, item ORDER BY line
        ) AS turn FROM unequal
    )
),
grouped AS (
    SELECT *, item AS shared FROM by_item WHERE paired
    UNION ALL
    SELECT
        * REPLACE (
            row_number() OVER (PARTITION BY source_file, header_pos, side, rate ORDER BY line) AS turn
        ),
        rate::VARCHAR
    FROM by_item WHERE NOT paired
),
headers AS (
    SELECT
        amended.source_file, amended.header_pos,
        created.doc_date AS created_date, edited.doc_date AS edited_date,
        created.adjustment AS created_amount, edited.adjustment AS edited_amount
    FROM amended
    JOIN checked_documents AS edited USING (source_file, header_pos)
    JOIN checked_documents AS created
        ON created.source_file = created_file AND created.header_pos = created_pos
),
changes AS (
    SELECT
        source_file, header_pos,
        CASE
            WHEN paired THEN 'rate'
            WHEN count(*) = 2 THEN 'item'
            WHEN min(side) = 'edited' THEN 'line_added'
            ELSE 'line_removed'
        END AS change,
        max(line) FILTER (side = 'created') AS created_line,
        max(line) FILTER (side = 'edited') AS edited_line,
        max(item) FILTER (side = 'created') AS created_item,
        max(item) FILTER (side = 'edited') AS edited_item,
        max(rate) FILTER (side = 'created') AS created_amount,
        max(rate) FILTER (side = 'edited') AS edited_amount
    FROM grouped
    GROUP BY source_file, header_pos, paired, shared, turn
    UNION ALL BY NAME
    SELECT source_file, header_pos, 'date' AS change, created_date, edited_date
    FROM headers WHERE created_date <> edited_date
    UNION ALL BY NAME
    SELECT source_file, header_pos, 'adjustment' AS change, created_amount, edited_amount
    FROM headers WHERE created_amount <> edited_amount
    UNION ALL BY NAME
    SELECT DISTINCT source_file, header_pos, 'line_order' AS change
    FROM lines ANTI JOIN unequal USING (source_file, header_pos)
    GROUP BY source_file, header_pos, line, item, rate
    HAVING count(*) = 1
)
SELECT
    source_file, header_pos, amended.doc_kind, entry_name AS party, doc_number, change,
    created_line, edited_line, created_item, edited_item, created_date, edited_date,
    created_amount, edited_amount,
    (coalesce(edited_amount, 0) - coalesce(created_amount, 0))::DECIMAL(18, 2) AS difference
FROM changes
JOIN amended USING (source_file, header_pos)
JOIN owned_rows USING (source_file, header_pos)
WHERE row_kind = 'header'
