-- Customers with one birth date and names at most two edits apart.
-- The distance function counts bytes, so each character of a pair is first replaced by a single byte.
WITH
    people AS (
        SELECT cst_id, string_split(lower(cst_firstname || ' ' || cst_lastname), '') AS name, min(bdate) AS birthdate
        FROM ($silver_customers) JOIN ($silver_demographics) ON cid = cst_key
        WHERE cst_firstname <> '' AND cst_lastname <> ''
        GROUP BY ALL
    ),
    pairs AS (
        SELECT
            a.cst_id AS customer_id_a, b.cst_id AS customer_id_b, birthdate, a.name AS name_a, b.name AS name_b,
            list_distinct(a.name || b.name) AS alphabet
        FROM people AS a JOIN people AS b USING (birthdate)
        WHERE a.cst_id < b.cst_id AND abs(len(a.name) - len(b.name)) <= 2
    )
SELECT
    customer_id_a, customer_id_b, birthdate,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN name_a], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN name_b], '')
    )::INT AS name_distance
FROM pairs
WHERE name_distance <= 2
