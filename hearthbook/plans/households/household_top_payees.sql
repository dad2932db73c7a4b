-- uses: household_ledger
WITH payees AS (
    SELECT
        household_id, year_month, coalesce(merchant_raw, description_raw, 'unknown') AS payee,
        ifnull(sum(amount_abs), 0) AS spend_amount, count(*) AS txn_count
    FROM household_ledger
    WHERE is_spend_target
    GROUP BY ALL
)
SELECT
    household_id, year_month,
    row_number() OVER (in_month ORDER BY spend_amount DESC, payee)::INTEGER AS payee_rank,
    payee, spend_amount, txn_count,
    ifnull(spend_amount / nullif(sum(spend_amount) OVER in_month, 0), 0) AS spend_share
FROM payees
WINDOW in_month AS (PARTITION BY household_id, year_month)
QUALIFY payee_rank <= 5
