-- uses: judged_transactions
SELECT canonical_dedup_key, rule_no, new_lv1 AS category_lv1, new_lv2 AS category_lv2
FROM judged_transactions
