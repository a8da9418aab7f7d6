WITH RECURSIVE entries AS (
    SELECT *
    FROM book_masters
    WHERE master_kind IN ('customer', 'vendor', 'item') AND entry_name <> '' AND entry_value <> ''
),
links AS (
    SELECT DISTINCT master_kind, one.entry_name, other.entry_name AS linked_name
    FROM entries AS one
    JOIN entries AS other USING (master_kind, entry_value)
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.master_kind, reached.entry_name, links.linked_name
    FROM reached
    JOIN links ON links.master_kind = reached.master_kind AND links.entry_name = reached.linked_name
)
SELECT
    reached.master_kind,
    reached.entry_name,
    min(linked_name) AS group_name,
    count(DISTINCT linked_name) AS n_names,
    count(DISTINCT entry_value) AS n_ids,
    arg_max(entry_value, entry_no) AS current_id
FROM reached
JOIN entries ON entries.master_kind = reached.master_kind AND entries.entry_name = linked_name
GROUP BY ALL
