-- Raw product versions whose own end date is not the day before the next version starts.
SELECT
    *,
    CASE
        WHEN source_end_dt < prd_start_dt THEN 'ends_before_start'
        WHEN source_end_dt IS NULL THEN 'left_open'
        WHEN rebuilt_end_dt IS NULL THEN 'no_successor'
        WHEN source_end_dt > rebuilt_end_dt THEN 'overlap'
        ELSE 'gap'
    END AS finding
FROM (
    SELECT
        raw.prd_id, raw.prd_key, raw.prd_start_dt::DATE AS prd_start_dt, raw.prd_end_dt::DATE AS source_end_dt,
        lead(raw.prd_start_dt::DATE) OVER versions - 1 AS rebuilt_end_dt
    FROM crm_prd_info AS raw
    WINDOW versions AS (
        PARTITION BY raw.prd_key
        ORDER BY
            raw.prd_start_dt NULLS FIRST, raw.prd_id NULLS FIRST, raw.prd_nm NULLS FIRST,
            raw.prd_cost NULLS FIRST, raw.prd_line NULLS FIRST, raw.prd_end_dt::DATE NULLS FIRST
    )
)
WHERE source_end_dt IS DISTINCT FROM rebuilt_end_dt
