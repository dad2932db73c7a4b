-- uses: judged_transactions, monthly_cashflow
SELECT
    year_month,
    kind_rule AS rule,
    ifnull(account_type, 'missing') AS source_type,
    count(*) AS row_count,
    ifnull(sum(amount_abs), 0) AS amount,
    ifnull(amount / nullif(any_value(income_amount), 0), 0) AS income_share
FROM judged_transactions
JOIN monthly_cashflow USING (year_month)
WHERE new_kind = 'income'
GROUP BY 1, 2, 3
