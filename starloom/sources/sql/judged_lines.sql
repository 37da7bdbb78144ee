-- The delivery's data lines with their fields and, if they cannot be loaded, the reason.
WITH
    lines AS (
        SELECT *, string_split(line_text, ',') AS fields
        FROM (SELECT * REPLACE (regexp_replace(line_text, '\r\z', '') AS line_text) FROM extract_lines)
        WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
    ),
    cells AS (
        SELECT
            *,
            fields[place] AS field,
            regexp_full_match(field[:10], '\d{4}-\d\d-\d\d')
                AND field[:4] <> '0000' AND try_cast(field[:10] AS DATE) IS NOT NULL AS real_day,
            field = '' OR CASE data_type
                WHEN 'VARCHAR' THEN true
                WHEN 'INTEGER' THEN regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS INTEGER) IS NOT NULL
                WHEN 'BIGINT' THEN regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS BIGINT) IS NOT NULL
                WHEN 'DATE' THEN real_day AND length(field) = 10
                ELSE real_day AND regexp_full_match(field[11:], '( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            END AS valid
        FROM lines JOIN ($bronze_columns) USING (extract_name)
    )
SELECT
    file_id, line_no, extract_name, line_text, fields,
    len(fields)::INT AS field_count,
    CASE WHEN len(fields) <> count(*) THEN 'field_count' WHEN NOT bool_and(valid) THEN 'bad_value' END AS reason,
    if(len(fields) = count(*), min_by(column_name, place) FILTER (NOT valid), NULL) AS column_name
FROM cells
GROUP BY file_id, line_no, extract_name, line_text, fields
