SELECT
    master_kind,
    entry_name,
    max(entry_no) AS entry_no,
    last(entry_value ORDER BY book_masters.entry_no) AS entry_value,
    count(*) AS versions,
    min(exported_on) AS first_exported
FROM book_masters
WHERE entry_name <> ''
GROUP BY ALL
