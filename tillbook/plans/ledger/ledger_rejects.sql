-- uses: checked_documents
SELECT source_file, header_pos AS row_pos, layout, reason
FROM checked_documents
WHERE reason IS NOT NULL
UNION ALL
SELECT source_file, row_pos, layout, 'orphan_line' FROM owned_rows WHERE row_kind = 'orphan'
