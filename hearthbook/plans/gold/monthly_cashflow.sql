-- uses: judged_transactions
SELECT
    year_month,
    sum(if(new_kind = 'income', amount_abs, 0)) AS income_amount,
    sum(if(new_spend, amount_abs, 0)) AS real_spend_amount,
    income_amount - real_spend_amount AS net_cashflow
FROM judged_transactions
GROUP BY year_month
