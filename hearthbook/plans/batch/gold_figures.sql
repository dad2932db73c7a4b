-- uses: monthly_cashflow, monthly_savings_estimate, monthly_spend_by_category
-- uses: monthly_spend_by_owner, data_completeness, review_queue_count, review_queue_detail
-- Every row of the seven Gold tables, reduced to its table, month and main figure.
SELECT 'monthly_cashflow' AS published_name, year_month, net_cashflow AS figure
FROM monthly_cashflow
UNION ALL
SELECT 'monthly_savings_estimate', year_month, estimated_savings FROM monthly_savings_estimate
UNION ALL
SELECT 'monthly_spend_by_category', year_month, spend_amount FROM monthly_spend_by_category
UNION ALL
SELECT 'monthly_spend_by_owner', year_month, spend_amount FROM monthly_spend_by_owner
UNION ALL
SELECT 'data_completeness', year_month, row_count FROM data_completeness
UNION ALL
SELECT 'review_queue_count', year_month, review_count FROM review_queue_count
UNION ALL
SELECT 'review_queue_detail', year_month, amount_abs FROM review_queue_detail
