-- uses: monthly_cashflow, gold_figures
WITH figures AS (
    SELECT
        unnest(['monthly_cashflow', 'monthly_savings_estimate']) AS table_name,
        year_month,
        real_spend_amount AS figure
    FROM monthly_cashflow
    UNION ALL
    SELECT * FROM gold_figures
    WHERE published_name NOT IN ('monthly_cashflow', 'monthly_savings_estimate')
)
SELECT
    table_name,
    count(year_month) AS row_count,
    count(*) FILTER (figure < 0) AS negative_count,
    count(year_month) - count(figure) AS null_count,
    min(figure) AS min_value
FROM unnest([
    'monthly_cashflow', 'monthly_savings_estimate', 'monthly_spend_by_category',
    'monthly_spend_by_owner', 'review_queue_detail'
]) names(table_name)
LEFT JOIN figures USING (table_name)
GROUP BY ALL
