-- The documents that hold 80% of a benchmark item's distinct five-word shingles.
WITH
    items AS (SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM benchmark),
    texts AS (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM documents),
    sized AS (SELECT *, least(len(words), 5) AS width FROM items WHERE len(words) > 0),
    wanted AS (
        SELECT DISTINCT
            item_id,
            unnest([array_to_string(words[n + 1:n + width], ' ') FOR n IN range(len(words) - width + 1)]) AS shingle
        FROM sized
    ),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    held AS (
        SELECT DISTINCT
            doc_id,
            string_agg(word, ' ') OVER (
                PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
            ) AS shingle
        FROM placed, (SELECT DISTINCT width FROM sized)
    ),
    sizes AS (SELECT item_id, count(*) AS item_shingles FROM wanted GROUP BY item_id)
SELECT doc_id, item_id, count(*) AS shared_shingles, item_shingles, count(*) / item_shingles AS containment
FROM held JOIN wanted USING (shingle) JOIN sizes USING (item_id)
GROUP BY doc_id, item_id, item_shingles
HAVING 5 * count(*) >= 4 * item_shingles
