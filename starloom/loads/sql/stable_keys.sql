-- The rows (key, name, detail) of "fresh" under the keys of "stored", both given by the enclosing statement.
SELECT
    coalesce(old.key, (SELECT count(*) FROM stored) + row_number() OVER (PARTITION BY old.key ORDER BY new.key)) AS key,
    coalesce(new.name, old.name) AS name,
    if(new.key IS NULL, old.detail, new.detail) AS detail
FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY key) AS turn FROM stored) AS old
FULL JOIN (SELECT *, row_number() OVER (PARTITION BY name ORDER BY key) AS turn FROM fresh) AS new
    ON old.name IS NOT DISTINCT FROM new.name AND old.turn = new.turn
