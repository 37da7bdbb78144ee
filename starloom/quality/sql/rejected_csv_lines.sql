-- The delivered lines that cannot be loaded.
SELECT * EXCLUDE (fields) FROM ($judged_lines) WHERE reason IS NOT NULL
