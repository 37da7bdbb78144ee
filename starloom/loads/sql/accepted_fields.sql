-- The fields of the delivery's loadable lines, with null for an empty one.
SELECT file_id, line_no, extract_name, [nullif(field, '') FOR field IN fields] AS f
FROM ($judged_lines)
WHERE reason IS NULL
