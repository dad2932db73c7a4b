-- uses: judged_transactions
SELECT year_month, ifnull(owner_scope, 'unknown') AS owner_scope, sum(amount_abs) AS spend_amount
FROM judged_transactions
WHERE new_spend
GROUP BY 1, 2
