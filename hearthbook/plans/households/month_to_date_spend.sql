-- uses: household_ledger
WITH days AS (
    SELECT household_id, txn_date, ifnull(sum(amount_abs), 0) AS day_spend
    FROM household_ledger
    WHERE is_spend_target
    GROUP BY ALL
)
SELECT
    *,
    sum(day_spend) OVER (PARTITION BY household_id, date_trunc('month', txn_date) ORDER BY txn_date)
        AS month_to_date,
    (
        SELECT ifnull(sum(earlier.day_spend), 0)
        FROM days earlier
        WHERE earlier.household_id = days.household_id
            AND date_diff('month', earlier.txn_date, days.txn_date) = 1
            AND day(earlier.txn_date) <= day(days.txn_date)
    ) AS previous_month_to_date
FROM days
