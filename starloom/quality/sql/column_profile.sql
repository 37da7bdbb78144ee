-- Statistics of each column of a relation named profiled.
WITH
    extremes AS (
        FROM (SELECT min(COLUMNS(*))::TEXT FROM profiled) UNPIVOT INCLUDE NULLS (low FOR column_name IN (COLUMNS(*)))
        JOIN (
            FROM (SELECT max(COLUMNS(*))::TEXT FROM profiled)
            UNPIVOT INCLUDE NULLS (high FOR column_name IN (COLUMNS(*)))
        ) USING (column_name)
    ),
    counts AS (
        SELECT column_name, value, count(*) AS n
        FROM (SELECT COLUMNS(*)::TEXT FROM profiled) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
        GROUP BY ALL
    )
SELECT
    column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    count(value) AS distinct_count,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
    low AS min_value,
    high AS max_value,
    coalesce(max(length(value)), 0)::INT AS max_length,
    coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_count,
    coalesce(sum(n) FILTER (length(value) > 50), 0)::BIGINT AS too_long_count
FROM extremes LEFT JOIN counts USING (column_name)
GROUP BY ALL
