-- uses: judged_transactions
SELECT year_month, new_lv1 AS category_lv1, new_lv2 AS category_lv2, sum(amount_abs) AS spend_amount
FROM judged_transactions
WHERE new_spend
GROUP BY 1, 2, 3
