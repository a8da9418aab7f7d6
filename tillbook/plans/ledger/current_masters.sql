-- The latest entry of each name, where neither name nor value is blank.
SELECT master_kind, entry_name, entry_value
FROM book_masters
WHERE entry_name <> ''
QUALIFY row_number() OVER (PARTITION BY master_kind, entry_name ORDER BY entry_no DESC) = 1
    AND entry_value <> ''
