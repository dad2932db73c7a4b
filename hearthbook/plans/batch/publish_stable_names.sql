-- uses: gold_figures
SELECT
    published_name,
    published_name || '_v2' AS target_name,
    column_names,
    count(year_month) AS row_count
FROM (VALUES
    ('monthly_cashflow', 'income_amount,net_cashflow,real_spend_amount,year_month'),
    ('monthly_spend_by_category', 'category_lv1,category_lv2,spend_amount,year_month'),
    ('monthly_spend_by_owner', 'owner_scope,spend_amount,year_month'),
    ('monthly_savings_estimate', 'estimated_savings,income_amount,real_spend_amount,year_month'),
    ('data_completeness', 'data_completeness_status,row_count,year_month'),
    ('review_queue_count', 'review_count,review_reason,year_month'),
    ('review_queue_detail', 'amount_abs,description_raw,direction,merchant_raw,owner_scope,'
        || 'review_reason,run_id,source_name,source_type,transaction_kind,txn_date,year_month')
) names(published_name, column_names)
LEFT JOIN gold_figures USING (published_name)
GROUP BY ALL
