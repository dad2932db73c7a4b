-- uses: judged_transactions
WITH cells AS (
    SELECT
        year_month,
        if(regexp_full_match(statement_month, '\d{4}-(0[1-9]|1[0-2])'), statement_month, NULL)
            AS billed,
        count(*) AS txn_count,
        ifnull(sum(amount_abs), 0) AS spend_amount
    FROM judged_transactions
    WHERE new_spend AND account_type = 'card'
    GROUP BY ALL
)
SELECT
    year_month, ifnull(billed, 'unknown') AS statement_month, txn_count, spend_amount,
    date_diff('month', (year_month || '-01')::DATE, (billed || '-01')::DATE)::INTEGER
        AS month_offset,
    ifnull(spend_amount / nullif(sum(spend_amount) OVER (PARTITION BY year_month), 0), 0)
        AS spend_share
FROM cells
