-- uses: owned_rows, current_masters
-- The lines of all documents, numbered and looked up.
SELECT
    source_file,
    row_pos,
    header_pos,
    row_number() OVER (PARTITION BY source_file, header_pos ORDER BY row_pos)::INT AS item_order,
    CASE WHEN is_service THEN 'service' ELSE entry_value END AS item_id,
    rate,
    1 AS quantity,
    nullif(regexp_extract(line.entry_name, '^[^_]*_(0|5|12|18|28)(_|$)', 1), '') AS slab,
    'eligible' AS itc_eligibility,
    'purchases' AS account_id
FROM owned_rows AS line
LEFT JOIN current_masters AS item ON master_kind = 'item' AND item.entry_name = line.entry_name
WHERE is_priced
