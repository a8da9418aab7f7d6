-- uses: offer_lines, first_labels
WITH labelled AS (
    SELECT
        *,
        regexp_matches(mislabel, 'Generic|Private') AS gen,
        mislabel = 'Branded OTC' AS brandedotc,
        mislabel = 'Generic OTC' AS genotc,
        mislabel IN ('Generic Medicine', 'Private Label') AS genmed,
        mislabel IN ('Branded Direct Medicine', 'Branded Medicine') AS brndmed,
        contains(mislabel, 'OTC') AS otc
    FROM offer_lines
    LEFT JOIN first_labels USING (productcode)
)
SELECT
    billdate, alternatestorecode, storecode, username,
    coalesce(sum(amount) FILTER (gen), 0)::DECIMAL(18, 2) AS gensale,
    coalesce(sum(qty) FILTER (gen), 0)::DECIMAL(18, 4) AS genqty,
    coalesce(sum(amount) FILTER (brandedotc), 0)::DECIMAL(18, 2) AS brandedotcsale,
    coalesce(sum(qty) FILTER (brandedotc), 0)::DECIMAL(18, 4) AS brandedotcqty,
    coalesce(sum(amount) FILTER (genotc), 0)::DECIMAL(18, 2) AS genotcsale,
    coalesce(sum(qty) FILTER (genotc), 0)::DECIMAL(18, 4) AS genotcqty,
    coalesce(sum(amount) FILTER (genmed), 0)::DECIMAL(18, 2) AS genmedsale,
    coalesce(sum(qty) FILTER (genmed), 0)::DECIMAL(18, 4) AS genmedqty,
    coalesce(sum(amount) FILTER (brndmed), 0)::DECIMAL(18, 2) AS brndmedsale,
    coalesce(sum(qty) FILTER (brndmed), 0)::DECIMAL(18, 4) AS brndmedqty,
    coalesce(sum(amount) FILTER (otc), 0)::DECIMAL(18, 2) AS otcsale,
    coalesce(sum(qty) FILTER (otc), 0)::DECIMAL(18, 4) AS otcqty
FROM labelled
GROUP BY ALL
