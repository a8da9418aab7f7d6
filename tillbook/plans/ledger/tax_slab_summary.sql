-- uses: accepted_lines
WITH slabs AS (
    SELECT
        date_trunc('month', doc_date)::DATE AS month,
        party_id AS vendor_id,
        slab::INT AS slab,
        count(*) AS n_lines,
        coalesce(sum(rate) FILTER (doc_kind = 'bill'), 0)::DECIMAL(18, 2) AS purchased,
        coalesce(sum(rate) FILTER (doc_kind = 'vendor_credit'), 0)::DECIMAL(18, 2) AS credited
    FROM accepted_lines
    WHERE party_kind = 'vendor' AND item_order > 0
    GROUP BY ALL
)
SELECT
    *, round((purchased - credited)::DECIMAL(24, 2) * slab * 0.01, 2)::DECIMAL(18, 2) AS input_tax
FROM slabs
