-- uses: headed_cells
SELECT
    source_file,
    row_pos,
    trunc(numbers['storecode'])::BIGINT AS storecode,
    trunc(numbers['productcode'])::BIGINT AS productcode,
    trunc(numbers['minstock'])::BIGINT AS minstock,
    trunc(numbers['maxstock'])::BIGINT AS maxstock
FROM headed_cells
WHERE regexp_full_match(source_file, '[^/]+/masters/(.*/)?allminmax\.csv')
