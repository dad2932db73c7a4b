-- uses: judged_transactions, dated_silver
WITH bills AS (
    SELECT
        funding_account AS account_name, due_on AS due_date,
        count(*) AS uses, sum(if(arrived, -amount_abs, amount_abs)) AS billed
    FROM judged_transactions
    JOIN (SELECT DISTINCT payment_due_date, due_on FROM dated_silver) USING (payment_due_date)
    WHERE account_type = 'card' AND funding_account IS NOT NULL AND due_on IS NOT NULL
    GROUP BY ALL
), debits AS (
    SELECT
        source_name AS account_name, txn_date AS due_date,
        count(*) AS payments, sum(amount_abs) AS debited
    FROM judged_transactions
    WHERE account_type = 'bank' AND new_kind = 'card_payment' AND source_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    account_name, due_date,
    ifnull(uses, 0) AS usage_count, ifnull(billed, 0) AS billed_amount,
    ifnull(payments, 0) AS debit_count, ifnull(debited, 0) AS debited_amount,
    CASE
        WHEN uses IS NULL THEN 'no_usage'
        WHEN payments IS NULL THEN 'no_debit'
        ELSE if(abs(billed_amount - debited_amount) < 1, 'matched', 'mismatch')
    END AS status
FROM bills
FULL JOIN debits USING (account_name, due_date)
