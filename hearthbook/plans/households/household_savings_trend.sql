-- uses: household_monthly_report
WITH looking_back AS (
    SELECT
        m.*,
        earlier.real_spend_amount AS earlier_spend,
        earlier.estimated_savings AS earlier_savings,
        date_diff('month', (earlier.year_month || '-01')::DATE, (m.year_month || '-01')::DATE)
            AS back
    FROM household_monthly_report m
    JOIN household_monthly_report earlier
        ON earlier.household_id = m.household_id AND earlier.year_month <= m.year_month
)
SELECT
    household_id, year_month, estimated_savings, real_spend_amount,
    sum(earlier_savings) AS cumulative_savings,
    estimated_savings / nullif(income_amount, 0) AS savings_rate,
    real_spend_amount - max(earlier_spend) FILTER (back = 1) AS spend_change,
    avg(earlier_spend) FILTER (back <= 2) AS spend_3m_average
FROM looking_back
GROUP BY household_id, year_month, estimated_savings, real_spend_amount, income_amount
