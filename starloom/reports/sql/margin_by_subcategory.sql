-- Gross margin at current cost.
SELECT
    * EXCLUDE (loss_lines),
    sales_amount - cost_amount AS margin,
    margin / nullif(sales_amount, 0) AS margin_ratio,
    loss_lines
FROM (
    SELECT
        category, subcategory, product_line,
        count(*) FILTER (costed) AS costed_lines,
        count(*) FILTER (NOT costed) AS uncosted_lines,
        coalesce(sum(line.sales_amount) FILTER (costed), 0)::BIGINT AS sales_amount,
        coalesce(sum(quantity::BIGINT * cost) FILTER (costed), 0)::BIGINT AS cost_amount,
        count(*) FILTER (costed AND quantity > 0 AND line.sales_amount < quantity::BIGINT * cost) AS loss_lines
    FROM (SELECT *, cost > 0 AND sales_amount + quantity IS NOT NULL AS costed FROM ($star_lines)) AS line
    WHERE product_key IS NOT NULL
    GROUP BY ALL
)
