-- uses: checked_documents, document_items
-- One row per line of an accepted document, and one for an accepted document without lines.
SELECT * REPLACE (coalesce(item_order, 0) AS item_order)
FROM checked_documents
LEFT JOIN document_items USING (source_file, header_pos)
WHERE reason IS NULL
