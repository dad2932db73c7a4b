-- uses: judged_transactions
SELECT
    year_month,
    sum(money) AS total_spend,
    sum(if(new_lv1 = 'その他', money, 0)) AS other_spend,
    ifnull(other_spend / nullif(total_spend, 0), 0) AS other_share,
    ifnull(sum(money) FILTER (new_lv1 IN ('その他', '未分類')) / nullif(total_spend, 0), 0)
        AS unclassified_share,
    ifnull(sum(money) FILTER (rule_no > 1) / nullif(total_spend, 0), 0) AS other_share_before
FROM (SELECT *, ifnull(amount_abs, 0) AS money FROM judged_transactions WHERE new_spend)
GROUP BY year_month
ORDER BY year_month
