WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
),
terms AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
),
postings AS (
    SELECT id, term, tf, sum(tf) OVER (PARTITION BY id) AS n, count(*) OVER (PARTITION BY term) AS df,
           count(DISTINCT id) OVER () AS all_docs, sum(tf) OVER () AS all_terms
    FROM terms
    WHERE NOT is_item
),
scores AS (
    SELECT item.id AS item_id, doc.id AS doc_id,
           sum(
               item.tf * floor(1000 * ln((2 * all_docs + 2) / (2 * df + 1)))::BIGINT
               * ((1000000000 * doc.tf) // (1000 * doc.tf + 8 * (25 + (75 * n * all_docs) // all_terms)))
           )::BIGINT AS score
    FROM terms AS item
    JOIN postings AS doc USING (term)
    WHERE item.is_item
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
