-- uses: owned_rows, document_items
SELECT source_file, row_pos, layout, row_kind, owned_rows.header_pos, item_order
FROM owned_rows
LEFT JOIN document_items USING (source_file, row_pos)
