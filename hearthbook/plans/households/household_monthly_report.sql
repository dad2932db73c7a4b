-- uses: household_ledger
WITH entries AS (
    SELECT
        *,
        if(is_spend_target, ifnull(amount_abs, 0), 0) AS spend,
        sum(spend) OVER (PARTITION BY household_id, year_month, category_lv1) AS category_spend
    FROM household_ledger
)
SELECT
    household_id,
    year_month,
    ifnull(sum(amount_abs) FILTER (transaction_kind = 'income'), 0) AS income_amount,
    sum(spend) AS real_spend_amount,
    sum(if(owner_scope = 'family', spend, 0)) AS family_spend,
    sum(if(owner_scope = 'personal', spend, 0)) AS personal_spend,
    income_amount - real_spend_amount AS estimated_savings,
    first(category_lv1 ORDER BY category_spend DESC, category_lv1) FILTER (is_spend_target)
        AS top_category,
    count(*) AS txn_count,
    count(*) FILTER (needs_review_flag) AS review_count,
    count(*) FILTER (data_completeness_status IS DISTINCT FROM 'complete') AS incomplete_count
FROM entries
GROUP BY household_id, year_month
