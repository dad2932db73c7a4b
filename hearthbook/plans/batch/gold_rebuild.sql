-- uses: monthly_cashflow, gold_figures
SELECT
    c.*,
    net_cashflow AS estimated_savings,
    ifnull(sum(figure) FILTER (published_name = 'monthly_spend_by_category'), 0) AS category_spend,
    ifnull(sum(figure) FILTER (published_name = 'monthly_spend_by_owner'), 0) AS owner_spend,
    ifnull(sum(figure) FILTER (published_name = 'data_completeness'), 0)::BIGINT AS ledger_rows,
    ifnull(sum(figure) FILTER (published_name = 'review_queue_count'), 0)::BIGINT AS review_count,
    count(*) FILTER (published_name = 'review_queue_detail') AS review_detail_rows
FROM monthly_cashflow c
JOIN gold_figures USING (year_month)
GROUP BY ALL
