-- uses: judged_transactions, non_spend_kinds
SELECT
    kind AS transaction_kind,
    (SELECT count(*) FROM judged_transactions WHERE new_kind = kind) AS row_count,
    (SELECT coalesce(sum(amount_abs), 0) FROM judged_transactions WHERE new_kind = kind)
        AS excluded_amount,
    (SELECT count(*) FROM judged_transactions WHERE new_kind = kind AND new_spend) AS bad_rows,
    (SELECT count(*) FROM judged_transactions j WHERE j.transaction_kind = kind AND is_spend_target)
        AS bad_rows_before
FROM non_spend_kinds
