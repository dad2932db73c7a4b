-- uses: judged_transactions
SELECT
    kind_rule AS rule,
    coalesce(transaction_kind, 'missing') AS kind_before,
    coalesce(new_kind, 'missing') AS kind_after,
    count(*) AS row_count,
    coalesce(sum(amount_abs), 0) AS amount
FROM judged_transactions
GROUP BY ALL
