-- uses: judged_transactions
SELECT
    number::INTEGER AS rule_no,
    count(canonical_dedup_key) AS row_count,
    coalesce(sum(amount_abs), 0) AS amount,
    count(*) FILTER (new_lv1 IS DISTINCT FROM category_lv1) AS changed_count
FROM range(10) numbers(number)
LEFT JOIN judged_transactions j ON j.rule_no = number
GROUP BY number
