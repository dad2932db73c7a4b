-- uses: proposed_rule_matches
SELECT
    year_month, category_lv1, new_category,
    count(*) AS txn_count, ifnull(sum(amount_abs), 0) AS spend_amount
FROM proposed_rule_matches
WHERE wins AND category_lv1 <> new_category
GROUP BY ALL
